SELECT * FROM verdict_events
