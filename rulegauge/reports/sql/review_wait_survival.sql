WITH endings AS (
    SELECT t.site_code, t.filter_decision, t.trigger_at, a.action_at,
        least(a.action_at, n.trigger_at, greatest((SELECT max(trigger_at) FROM queued_triggers),
            (SELECT max(action_at) FROM final_actions))) AS ended_at
    FROM (SELECT DISTINCT ad_id, site_code, trigger_at, filter_decision FROM queued_triggers) t
    ASOF LEFT JOIN final_actions a
        ON a.ad_id = t.ad_id AND a.site_code = t.site_code AND t.trigger_at < a.action_at
    ASOF LEFT JOIN queued_triggers n
        ON n.ad_id = t.ad_id AND n.site_code = t.site_code AND t.trigger_at < n.trigger_at
),
lengths AS (
    SELECT *, sum(waits) OVER (PARTITION BY site_code, filter_decision ORDER BY length_min DESC)
        AS at_risk
    FROM (
        SELECT site_code, filter_decision, date_sub('minute', trigger_at, ended_at) AS length_min,
            count(*) AS waits, count(*) FILTER (action_at = ended_at) AS answers
        FROM endings GROUP BY ALL
    )
)
SELECT site_code, filter_decision, horizon_min, sum(waits)::BIGINT AS waits,
    sum(if(length_min <= horizon_min, answers, 0))::BIGINT AS answered,
    product(if(length_min <= horizon_min, 1 - answers / at_risk, 1)) AS still_waiting
FROM lengths, unnest([5, 15, 60, 240, 1440]) h(horizon_min)
GROUP BY ALL
