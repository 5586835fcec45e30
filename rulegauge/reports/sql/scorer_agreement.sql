WITH flags AS (
    SELECT site_code, partition_day, ad_id,
        coalesce(bool_or(source = 'ad-filters' AND len(match_list) > 0), false) AS f,
        coalesce(bool_or(source = 'ad-scorer'
            AND verdict_type IN ('ad.verdict.reject', 'ad.verdict.premoderate')), false) AS s
    FROM verdicts WHERE has_ad GROUP BY ALL
)
SELECT * EXCLUDE (n, by_chance),
    (n * (by_both + by_neither) - by_chance) / nullif(n * n - by_chance, 0) AS kappa
FROM (
    SELECT site_code, partition_day,
        count(*) FILTER (f AND s) AS by_both, count(*) FILTER (f AND NOT s) AS filters_only,
        count(*) FILTER (s AND NOT f) AS scorer_only, count(*) FILTER (NOT (f OR s)) AS by_neither,
        count(*) AS n,
        count(*) FILTER (f) * count(*) FILTER (s)
            + count(*) FILTER (NOT f) * count(*) FILTER (NOT s) AS by_chance
    FROM flags GROUP BY ALL
)
