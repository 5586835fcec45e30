SELECT DISTINCT ad_id, site_code, trigger_at, trigger_at + INTERVAL 1 HOUR AS due_at
FROM (FROM queued_triggers WHERE decision = 'premoderate') t
ANTI JOIN final_actions a ON a.ad_id = t.ad_id AND a.site_code = t.site_code
    AND action_at > trigger_at AND action_at <= trigger_at + INTERVAL 1 HOUR
