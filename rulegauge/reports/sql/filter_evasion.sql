WITH submissions AS (
    SELECT *, lead(trigger_at) OVER one_ad AS next_at, lead(fired) OVER one_ad AS next_fired
    FROM (
        SELECT ad_id, site_code, trigger_at, list_distinct(flatten(list(filter_set))) AS fired
        FROM triggers WHERE has_ad AND trigger_at IS NOT NULL GROUP BY ALL
    )
    WINDOW one_ad AS (PARTITION BY ad_id, site_code ORDER BY trigger_at)
)
SELECT site_code, filter_id, count(*) AS retries,
    count(*) FILTER (NOT list_contains(next_fired, filter_id)) AS evaded,
    count(*) FILTER (len(next_fired) = 0) AS passed_clean,
    evaded / retries AS evasion_rate
FROM (
    SELECT *, unnest(fired) AS filter_id
    FROM submissions s SEMI JOIN rejections r ON r.ad_id = s.ad_id AND r.site_code = s.site_code
        AND r.event_at >= s.trigger_at AND r.event_at < s.next_at
)
GROUP BY site_code, filter_id
