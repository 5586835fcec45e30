SELECT *, row_count / sum(row_count) OVER one_site AS row_share,
    sum(row_count) OVER (one_site ORDER BY lag_days) / sum(row_count) OVER one_site
        AS cumulative_share,
    lag_days IN (-1, 0) AS in_window
FROM (
    SELECT table_name, site_code, (partition_day - local_at::DATE)::INT AS lag_days,
        count(*) AS row_count
    FROM (
        SELECT 'decision_events' AS table_name, site_code, partition_day, local_at FROM decisions
        UNION ALL
        SELECT 'moderator_actions', site_code, partition_day, local_at FROM actions
    )
    WHERE local_at IS NOT NULL GROUP BY ALL
)
WINDOW one_site AS (PARTITION BY table_name, site_code)
