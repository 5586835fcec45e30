SELECT * EXCLUDE (hit_date, run_date) FROM samples_by_run WHERE run_date = DATE '2024-04-01'
