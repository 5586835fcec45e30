SELECT ad_id, site_code, action_at, moderator_decision, trigger_at, filter_decision,
    matches_json, latency_min
FROM review_rows
