WITH versions AS (
    SELECT site_code, filter_id, filter_version, count(*) AS n,
        count(*) FILTER (moderator_decision = 'reject') AS rejects,
        row_number() OVER (PARTITION BY site_code, filter_id
            ORDER BY min(trigger_at), filter_version) AS place
    FROM version_reviews GROUP BY site_code, filter_id, filter_version
)
SELECT * EXCLUDE (p), (reject_rate - previous_rate)
    / nullif(sqrt(p * (1 - p) * (1 / reviews + 1 / previous_reviews)), 0) AS z_score
FROM (
    SELECT site_code, filter_id, a.filter_version, b.filter_version AS previous_version,
        a.n AS reviews, b.n AS previous_reviews,
        a.rejects / a.n AS reject_rate, b.rejects / b.n AS previous_rate,
        (a.rejects + b.rejects) / (a.n + b.n) AS p
    FROM versions a JOIN versions b USING (site_code, filter_id)
    WHERE a.place = b.place + 1
)
