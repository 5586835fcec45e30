SELECT * FROM decision_counts
