WITH routed AS (
    SELECT site_code, ad_id, filter_id,
        list_transform(
            [match_list, list_filter(match_list, lambda m: split_part(m, '|', 1) <> filter_id)],
            lambda kept: coalesce(list_filter(
                ['reject', 'premoderate', 'postmoderate'],
                lambda r: r IN list_transform(kept, lambda m: split_part(m, '|', 4))
            )[1], 'accept')
        ) AS routes
    FROM firing_rows
)
SELECT site_code, filter_id, routes[1] AS route_with, routes[2] AS route_without,
    count(*) AS trigger_count, count(DISTINCT ad_id) FILTER (was_rejected) AS rejected_ads
FROM routed LEFT JOIN ever_rejected USING (ad_id, site_code)
GROUP BY ALL
