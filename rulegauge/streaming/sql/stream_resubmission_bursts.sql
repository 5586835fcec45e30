WITH moments AS (
    SELECT ad_id, site_code, trigger_at, bool_or(decision = 'reject') AS refused,
        flatten(list(filter_set)) AS fired,
        coalesce(trigger_at > INTERVAL 30 MINUTES + lag(trigger_at)
            OVER (PARTITION BY ad_id, site_code ORDER BY trigger_at), true) AS opens
    FROM triggers WHERE has_ad AND trigger_at IS NOT NULL
    GROUP BY ad_id, site_code, trigger_at
)
SELECT ad_id, site_code, min(trigger_at) AS started_at, max(trigger_at) AS ended_at,
    count(*) AS submissions, count(*) FILTER (refused) AS autorejects,
    len(list_distinct(flatten(list(fired)))) AS filter_count
FROM (
    SELECT *, sum(opens::INT) OVER (PARTITION BY ad_id, site_code ORDER BY trigger_at) AS burst
    FROM moments
)
GROUP BY ad_id, site_code, burst HAVING count(*) >= 3
