WITH screened AS (
    SELECT *, local_at::DATE AS run_date,
        CASE WHEN NOT is_final THEN 'not_final'
            WHEN NOT has_ad THEN 'no_ad'
            WHEN local_at IS NULL THEN 'no_local_time'
            WHEN run_date - partition_day NOT IN (0, 1) THEN 'outside_window' END AS early_fate
    FROM actions
),
fates AS (
    SELECT site_code, CASE
        WHEN early_fate IS NOT NULL THEN early_fate
        WHEN row_number() OVER (PARTITION BY ad_id, site_code, received_at, early_fate) > 1
            THEN 'same_instant'
        WHEN NOT EXISTS (FROM queued_triggers t WHERE t.ad_id = a.ad_id
            AND t.site_code = a.site_code AND t.trigger_at < a.received_at) THEN 'no_trigger'
        WHEN o.trigger_at IS NULL THEN 'trigger_outside_window'
        WHEN len(o.match_list) > 0 THEN 'counted'
        ELSE 'no_matches' END AS fate
    FROM screened a
    LEFT JOIN (SELECT *, action_at AS received_at FROM outcomes) o
        USING (ad_id, site_code, received_at)
)
SELECT site_code, fate, count(*) AS actions,
    count(*) / sum(count(*)) OVER (PARTITION BY site_code) AS site_share
FROM fates GROUP BY site_code, fate
