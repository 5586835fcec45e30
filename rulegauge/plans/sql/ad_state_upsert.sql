SELECT ad_id, site_code, min(step_at) AS first_at, max(step_at) AS last_at,
    first(step ORDER BY step_at DESC, step DESC) AS last_step,
    any_value(action ORDER BY step_at DESC, action) AS last_action
FROM steps GROUP BY ALL
