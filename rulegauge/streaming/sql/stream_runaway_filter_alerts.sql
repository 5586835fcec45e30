WITH windowed AS (
    SELECT site_code, ad_id, filter_set,
        date_trunc('hour', trigger_at) - to_hours(unnest(range(6))) AS window_start
    FROM triggers WHERE has_ad AND trigger_at IS NOT NULL
)
SELECT site_code, filter_id, window_start, f.filter_ads, site_ads,
    f.filter_ads / site_ads AS ad_share
FROM (
    SELECT site_code, filter_id, window_start, count(DISTINCT ad_id) AS filter_ads
    FROM (SELECT *, unnest(filter_set) AS filter_id FROM windowed) GROUP BY ALL
) f
JOIN (SELECT site_code, window_start, count(DISTINCT ad_id) AS site_ads FROM windowed GROUP BY ALL)
    USING (site_code, window_start)
WHERE f.filter_ads >= 5 AND 2 * f.filter_ads > site_ads
