SELECT table_name, ad_id, site_code, partition_day,
    concat_ws(',',
        if(has_ad, NULL, 'no_ad'),
        if(site_code NOT IN (SELECT site_code FROM site_zones), 'unknown_site', NULL),
        if(no_time, 'no_time', NULL),
        if(bad_list, 'bad_list', NULL),
        if(bad_embedded, 'bad_embedded', NULL)) AS reasons
FROM (
    SELECT 'decision_events' AS table_name, *, event_at IS NULL AS no_time FROM decisions
    UNION ALL BY NAME
    SELECT 'moderator_actions' AS table_name, *, received_at IS NULL AS no_time FROM actions
    UNION ALL BY NAME
    SELECT 'verdict_events' AS table_name, *, other_verdicts_json IS NOT NULL
        AND coalesce(json_type(others_json), '') NOT IN ('ARRAY', 'NULL') AS bad_embedded
    FROM verdicts
)
WHERE reasons <> ''
