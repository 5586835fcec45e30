SELECT ad_id, site_code, moderator_decision, filter_decision, trigger_at, action_at,
    date_sub('minute', trigger_at, action_at) AS latency_min, match_list
FROM outcomes
