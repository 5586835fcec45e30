WITH RECURSIVE site_sizes AS (
    SELECT site_code, count(DISTINCT ad_id) AS baskets FROM filter_ads GROUP BY ALL
),
items AS (
    SELECT site_code, ad_id, was_rejected, baskets, filter_id
    FROM filter_ads JOIN filter_sizes USING (site_code, filter_id) JOIN site_sizes USING (site_code)
    WHERE ads >= 10 AND 100 * ads >= baskets
),
held AS (
    SELECT *, filter_id AS filter_ids, 1 AS set_size FROM items
    UNION ALL
    SELECT i.*, h.filter_ids || '|' || i.filter_id, h.set_size + 1
    FROM held h JOIN items i
        ON i.site_code = h.site_code AND i.ad_id = h.ad_id AND i.filter_id > h.filter_id
    WHERE h.set_size < 5
)
SELECT site_code, filter_ids, set_size, count(*) AS ads, count(*) / baskets AS support,
    count(was_rejected) / count(*) AS reject_rate
FROM held WHERE set_size >= 2
GROUP BY site_code, filter_ids, set_size, baskets
HAVING count(*) >= 10 AND 100 * count(*) >= baskets
