WITH counted AS (FROM dated_hits WHERE ad_id IS NOT NULL),
calendar AS (
    SELECT unnest(generate_series(min(hit_date), max(hit_date), INTERVAL 1 DAY))::DATE AS hit_date
    FROM counted
),
grid AS (SELECT site_code, hit_date, n::VARCHAR AS hours FROM site_zones, calendar, range(24) t(n))
SELECT site_code, hit_date AS local_date, hours::INT AS local_hour,
    count(*) FILTER (moderator_decision = 'accept') AS accepted,
    count(*) FILTER (moderator_decision = 'edit') AS edited,
    count(*) FILTER (moderator_decision = 'reject') AS rejected,
    count(*) FILTER (moderator_decision = 'autoreject') AS autorejected,
    (sum(count(ad_id)) OVER (PARTITION BY site_code, hit_date ORDER BY hours::INT))::BIGINT
        AS day_running_total
FROM grid LEFT JOIN counted USING (site_code, hit_date, hours)
GROUP BY site_code, hit_date, hours
