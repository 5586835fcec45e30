WITH judged AS (
    SELECT *, list_transform(match_list, lambda m: split_part(m, '|', 4)) AS standalone,
        CASE WHEN match_list IS NULL THEN 'unknown'
            WHEN list_contains(standalone, 'reject') THEN 'reject'
            WHEN list_contains(standalone, 'premoderate') THEN 'premoderate'
            WHEN list_contains(standalone, 'postmoderate') THEN 'postmoderate'
            ELSE 'accept' END AS expected_decision
    FROM triggers
)
SELECT site_code, expected_decision, filter_decision, count(*) AS trigger_count,
    count(*) FILTER (len(list_filter(match_list, lambda m: m LIKE '%|%|%|%|%')) > 0)
        AS piped_triggers,
    coalesce(expected_decision = filter_decision, false) AS agrees
FROM judged GROUP BY ALL
