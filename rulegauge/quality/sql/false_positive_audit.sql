SELECT site_code, filter_id, count(*) AS false_positives,
    count(*) FILTER (fate = 1) AS rejected_later,
    count(*) FILTER (fate = 2) AS rejected_earlier,
    count(*) FILTER (fate = 3) AS rejected_otherwise,
    count(*) FILTER (fate = 4) AS cleared,
    count(*) FILTER (fate IS NULL) AS unreviewed
FROM (
    SELECT site_code, filter_id, (
        SELECT min(CASE WHEN rejected_on > h.partition_day THEN 1
            WHEN rejected_on < h.partition_day THEN 2 WHEN outcome = 'reject' THEN 3 ELSE 4 END)
        FROM (
            SELECT ad_id, site_code, decision AS outcome,
                if(moderation_category = 'default', partition_day, NULL) AS rejected_on
            FROM decisions WHERE decision = 'reject'
            UNION
            SELECT ad_id, site_code, action, NULL FROM actions WHERE is_final
        ) j
        WHERE j.ad_id = h.ad_id AND j.site_code = h.site_code
    ) AS fate
    FROM verdict_hits h WHERE NOT mended AND NOT rejected AND ad_id IS NOT NULL
)
GROUP BY ALL
