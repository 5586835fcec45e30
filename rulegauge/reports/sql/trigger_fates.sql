SELECT *, CASE
    WHEN first_action_at <= coalesce(next_trigger_at, 'infinity') THEN 'reviewed'
    WHEN next_trigger_at IS NOT NULL THEN 'superseded'
    ELSE 'unanswered' END AS fate
FROM (
    SELECT t.ad_id, t.site_code, trigger_at, count(action_at) AS later_actions,
        min(action_at) AS first_action_at,
        lead(trigger_at) OVER (PARTITION BY t.ad_id, t.site_code ORDER BY trigger_at)
            AS next_trigger_at
    FROM (SELECT DISTINCT ad_id, site_code, trigger_at FROM queued_triggers) t
    LEFT JOIN final_actions a
        ON a.ad_id = t.ad_id AND a.site_code = t.site_code AND action_at > trigger_at
    GROUP BY t.ad_id, t.site_code, trigger_at
)
