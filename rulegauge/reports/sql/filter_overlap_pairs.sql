SELECT site_code, filter_a, filter_b, ads_a, ads_b, shared_ads, shared_rejected,
    shared_ads / (ads_a + ads_b - shared_ads) AS jaccard
FROM filter_pairs WHERE filter_a < filter_b
