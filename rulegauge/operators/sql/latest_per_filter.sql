SELECT * EXCLUDE (hit_date, recency_rank) FROM ranked_accepts WHERE recency_rank <= 5
