SELECT site_code, source, moderation_category, count(DISTINCT ad_id) AS rejected_ads,
    count(DISTINCT ad_id) FILTER (NOT EXISTS (
        FROM firing_rows m WHERE m.ad_id = d.ad_id AND m.site_code = d.site_code
    )) AS missed_ads,
    missed_ads / rejected_ads AS miss_rate
FROM decisions d WHERE has_ad AND decision = 'reject'
GROUP BY site_code, source, moderation_category
