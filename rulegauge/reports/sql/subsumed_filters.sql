SELECT site_code, filter_a AS filter_id, filter_b AS covered_by, ads_a AS ads, shared_ads,
    rejected_a - shared_rejected AS missed_rejected, 20 * shared_ads >= 19 * ads_b AS mutual
FROM filter_pairs
WHERE ads_a >= 10 AND 20 * shared_ads >= 19 * ads_a
QUALIFY row_number() OVER (PARTITION BY site_code, filter_a ORDER BY shared_ads DESC, filter_b) = 1
