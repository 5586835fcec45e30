WITH RECURSIVE blamed AS (
    SELECT ad_id, site_code, action_at, filter_id
    FROM filter_reviews WHERE moderator_decision = 'reject'
),
strengths AS (
    SELECT *, 0.5::DOUBLE AS strength, 0 AS iteration FROM review_counts
    UNION ALL
    SELECT site_code, filter_id, reviews, rejected, sum(credit) / reviews, iteration + 1
    FROM (
        SELECT *, strength / (1 - product(1 - strength)
            OVER (PARTITION BY ad_id, site_code, action_at)) AS credit
        FROM blamed JOIN strengths USING (site_code, filter_id)
        WHERE iteration < 10
    )
    GROUP BY site_code, filter_id, reviews, rejected, iteration
)
SELECT * EXCLUDE (iteration) FROM strengths WHERE iteration = 10
UNION ALL
SELECT *, 0 FROM review_counts WHERE rejected = 0
