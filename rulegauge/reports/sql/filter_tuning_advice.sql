WITH terms AS (
    SELECT *, rejected / reviews AS p, 1.96::DOUBLE AS z,
        p + z * z / (2 * reviews) AS centre,
        z * sqrt(p * (1 - p) / reviews + z * z / (4 * reviews * reviews)) AS reach
    FROM review_counts
)
SELECT site_code, filter_id, reviews, rejected,
    if(rejected = 0, 0, (centre - reach) / (1 + z * z / reviews)) AS lower_bound,
    (centre + reach) / (1 + z * z / reviews) AS upper_bound,
    CASE WHEN lower_bound >= 0.8 THEN 'autoreject' WHEN upper_bound <= 0.1 THEN 'retire'
        ELSE 'keep' END AS advice
FROM terms
