WITH RECURSIVE links AS (FROM filter_pairs WHERE 2 * shared_ads >= ads_a + ads_b - shared_ads),
reached AS (
    SELECT site_code, filter_id, filter_id AS origin FROM filter_sizes
    UNION
    SELECT l.site_code, l.filter_b, r.origin
    FROM reached r JOIN links l ON l.site_code = r.site_code AND l.filter_a = r.filter_id
    WHERE r.origin < l.filter_b
),
labels AS (SELECT site_code, filter_id, min(origin) AS group_id FROM reached GROUP BY ALL)
SELECT site_code, filter_id, group_id, group_size, group_ads
FROM labels
JOIN (
    SELECT site_code, group_id, count(DISTINCT filter_id) AS group_size,
        count(DISTINCT ad_id) AS group_ads
    FROM labels JOIN filter_ads USING (site_code, filter_id) GROUP BY ALL
) USING (site_code, group_id)
