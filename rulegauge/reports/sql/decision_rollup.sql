SELECT CASE grouping(site_code, filter_id, filter_version)
        WHEN 0 THEN 'version' WHEN 1 THEN 'filter' WHEN 3 THEN 'site' ELSE 'all' END AS grain,
    site_code, filter_id, filter_version, hit_date,
    count(ad_id) AS total_decisions,
    count(DISTINCT (ad_id, site_code)) FILTER (ad_id IS NOT NULL) AS ads,
    count(DISTINCT (ad_id, site_code)) FILTER (moderator_decision = 'accept') AS accepted_ads
FROM dated_hits
GROUP BY ROLLUP (site_code, filter_id, filter_version), ROLLUP (hit_date)
HAVING count(*) > 0
