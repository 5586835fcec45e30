SELECT table_name, year, month, day, count(*) AS row_count,
    count(DISTINCT whole_row) AS distinct_rows,
    count(*) FILTER (ad_id IS NULL OR site_code IS NULL) AS rows_without_ad,
    count(DISTINCT (ad_id, site_code)) FILTER (ad_id IS NOT NULL AND site_code IS NOT NULL) AS ads
FROM (
    SELECT 'decision_events' AS table_name, year, month, day, ad_id, site_code,
        to_json(t)::VARCHAR AS whole_row
    FROM decision_events t
    UNION ALL
    SELECT 'moderator_actions', year, month, day, ad_id::VARCHAR, site_code, to_json(t)::VARCHAR
    FROM moderator_actions t
    UNION ALL
    SELECT 'verdict_events', year, month, day, ad_id, site_code, to_json(t)::VARCHAR
    FROM verdict_events t
)
GROUP BY ALL
