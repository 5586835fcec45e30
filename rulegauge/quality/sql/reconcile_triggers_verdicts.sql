SELECT partition_day, site_code, filter_id,
    count(*) FILTER (triggered AND judged) AS in_both,
    count(*) FILTER (judged IS NULL) AS only_triggers,
    count(*) FILTER (triggered IS NULL) AS only_verdicts
FROM (
    SELECT DISTINCT partition_day, site_code, ad_id, filter_id, true AS triggered
    FROM firing_rows WHERE has_ad
)
FULL JOIN (
    SELECT DISTINCT partition_day, site_code, ad_id,
        split_part(unnest(match_list), '|', 1) AS filter_id, true AS judged
    FROM verdicts WHERE has_ad AND source = 'ad-filters'
) USING (partition_day, site_code, ad_id, filter_id)
WHERE filter_id IS NOT NULL
GROUP BY ALL
