SELECT * EXCLUDE (hit_date) FROM ranked_accepts
