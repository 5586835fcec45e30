SELECT ad_id, site_code, partition_day, source,
    if(source = 'ad-filters', 'own', 'embedded') AS origin,
    if(source = 'ad-filters', other_rule, source = 'ad-scorer') AS co_detected
FROM verdicts WHERE source IS NOT NULL
