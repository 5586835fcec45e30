WITH distinct_triggers AS (
    SELECT ad_id, site_code, trigger_at, filter_decision, matches_json, count(*) AS copies
    FROM triggers GROUP BY ALL
),
spans AS (
    SELECT *, lead(trigger_at) OVER (PARTITION BY ad_id, site_code, filter_decision
        ORDER BY trigger_at, matches_json NULLS FIRST) AS replaced_at
    FROM distinct_triggers
)
SELECT t.ad_id, t.site_code, action_at, moderator_decision, trigger_at, filter_decision,
    matches_json, date_sub('minute', trigger_at, action_at) AS latency_min, copies, (
        SELECT count(*) FROM final_actions f
        WHERE f.ad_id = t.ad_id AND f.site_code = t.site_code AND f.action_at > t.trigger_at
            AND t.filter_decision IN ('premoderate', 'postmoderate')
    ) AS later_actions
FROM spans t
LEFT JOIN (
    SELECT ad_id, site_code, action_at, min(action) AS moderator_decision
    FROM final_actions GROUP BY ALL
) a ON a.ad_id = t.ad_id AND a.site_code = t.site_code
    AND action_at > if(filter_decision IN ('premoderate', 'postmoderate'), trigger_at, NULL)
    AND action_at <= coalesce(replaced_at, 'infinity')
