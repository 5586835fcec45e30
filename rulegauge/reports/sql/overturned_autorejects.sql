WITH cases AS (
    SELECT c.site_code, c.filter_id, c.ad_id, c.trigger_at, count(a.event_at) > 0 AS has_appeal,
        bool_or(a.decision = 'accept') AS was_granted
    FROM (FROM firing_rows WHERE decision = 'reject' AND has_ad AND trigger_at IS NOT NULL) c
    LEFT JOIN (FROM decisions WHERE moderation_category = 'appeal') a
        ON a.ad_id = c.ad_id AND a.site_code = c.site_code
        AND a.event_at > c.trigger_at AND a.event_at <= c.trigger_at + INTERVAL 72 HOURS
    GROUP BY ALL
)
SELECT site_code, filter_id, count(*) AS autorejects, count(*) FILTER (has_appeal) AS appealed,
    count(*) FILTER (was_granted) AS overturned, overturned / autorejects AS overturn_rate
FROM cases GROUP BY site_code, filter_id
