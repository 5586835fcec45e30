SELECT site_code, filter_id, count(*) AS reviews,
    count(*) FILTER (was_delayed) AS delayed,
    sum(if(was_delayed, latency_min, 0))::BIGINT AS delayed_minutes,
    count(*) FILTER (was_exposed) AS exposed,
    sum(if(was_exposed, latency_min, 0))::BIGINT AS exposed_minutes
FROM (
    SELECT *, action_at = min(action_at) OVER (PARTITION BY ad_id, site_code, trigger_at) AS ends_wait,
        ends_wait AND filter_decision = 'premoderate' AND moderator_decision <> 'reject' AS was_delayed,
        ends_wait AND filter_decision = 'postmoderate' AND moderator_decision = 'reject' AS was_exposed
    FROM filter_reviews
)
GROUP BY ALL
