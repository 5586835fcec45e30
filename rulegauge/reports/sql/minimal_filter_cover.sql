-- Each step keeps the targets that its pick leaves uncovered.
WITH RECURSIVE uncovered AS (
    SELECT site_code, ad_id, filter_id, 1 AS pick FROM filter_ads WHERE was_rejected
    UNION ALL
    SELECT site_code, ad_id, filter_id, pick + 1
    FROM (
        SELECT *, first(filter_id) OVER (PARTITION BY site_code ORDER BY gain DESC, filter_id)
            AS chosen
        FROM (SELECT *, count(*) OVER (PARTITION BY site_code, filter_id) AS gain FROM uncovered)
    )
    QUALIFY NOT bool_or(filter_id = chosen) OVER (PARTITION BY site_code, ad_id)
),
picks AS (
    SELECT site_code, pick, filter_id, count(*) AS new_ads
    FROM uncovered GROUP BY site_code, pick, filter_id
    QUALIFY row_number() OVER (PARTITION BY site_code, pick ORDER BY new_ads DESC, filter_id) = 1
)
SELECT site_code, pick, filter_id, new_ads, covered / targets AS covered_share
FROM (
    SELECT *, sum(new_ads) OVER (PARTITION BY site_code ORDER BY pick) AS covered,
        sum(new_ads) OVER (PARTITION BY site_code) AS targets
    FROM picks
)
WHERE 20 * (covered - new_ads) < 19 * targets
