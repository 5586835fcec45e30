WITH moments AS (
    SELECT site_code, avg(rejected / reviews) AS m, var_pop(rejected / reviews) AS v
    FROM review_counts WHERE reviews >= 10 GROUP BY ALL
),
priors AS (SELECT *, m * (1 - m) / v - 1 AS w FROM moments WHERE v >= 1e-6 AND w >= 1e-6)
SELECT site_code, filter_id, reviews, rejected,
    coalesce(m, 0.5) AS prior_mean, coalesce(w, 2) AS prior_weight,
    (rejected + prior_mean * prior_weight) / (reviews + prior_weight) AS smoothed_rate
FROM review_counts LEFT JOIN priors USING (site_code)
