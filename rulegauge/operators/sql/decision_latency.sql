SELECT ad_id, site_code, trigger_at, action_at, latency_min FROM review_rows
