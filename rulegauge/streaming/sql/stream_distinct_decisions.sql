SELECT DISTINCT * EXCLUDE (year, month, day) FROM decision_events
