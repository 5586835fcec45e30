WITH catches AS (
    SELECT *, count(*) OVER (PARTITION BY site_code, ad_id) = 1 AS alone,
        EXISTS (FROM scorer_flags s WHERE s.ad_id = f.ad_id AND s.site_code = f.site_code)
            AS flagged
    FROM filter_ads f
)
SELECT site_code, filter_id, count(*) AS ads, count(was_rejected) AS rejected_ads,
    count(was_rejected) FILTER (alone) AS sole_catches,
    count(was_rejected) FILTER (alone AND NOT flagged) AS sole_unflagged,
    count(was_rejected) / any_value(site_rejected) AS site_recall
FROM catches
LEFT JOIN (SELECT site_code, count(*) AS site_rejected FROM ever_rejected GROUP BY ALL)
    USING (site_code)
GROUP BY ALL
