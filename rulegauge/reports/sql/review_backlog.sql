WITH clock AS (
    SELECT TIMESTAMP '2024-03-25' + to_hours(n) AS hour_at FROM generate_series(0, 14 * 24) t(n)
),
latest AS (
    SELECT ad_id, site_code, hour_at, max(trigger_at) AS queued_at,
        max(trigger_at) FILTER (decision = 'premoderate') AS premoderated_at
    FROM queued_triggers JOIN clock ON trigger_at <= hour_at
    GROUP BY ALL
),
waiting AS (
    FROM latest t ANTI JOIN final_actions a ON a.ad_id = t.ad_id AND a.site_code = t.site_code
        AND action_at > queued_at AND action_at <= hour_at
)
SELECT site_code, hour_at, count(ad_id) AS waiting_ads,
    count(*) FILTER (premoderated_at = queued_at) AS waiting_premoderate
FROM (FROM (SELECT DISTINCT site_code FROM queued_triggers), clock)
LEFT JOIN waiting USING (site_code, hour_at)
GROUP BY ALL
