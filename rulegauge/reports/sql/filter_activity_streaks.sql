WITH marked AS (
    SELECT *, partition_day - 1 IS DISTINCT FROM lag(partition_day)
        OVER (PARTITION BY site_code, filter_id ORDER BY partition_day) AS opens
    FROM daily_firings
),
runs AS (
    SELECT site_code, filter_id, min(partition_day) AS first_day, max(partition_day) AS last_day,
        sum(firings)::BIGINT AS firings
    FROM (
        SELECT *, sum(opens::INT) OVER (PARTITION BY site_code, filter_id ORDER BY partition_day)
            AS run
        FROM marked
    )
    GROUP BY site_code, filter_id, run
)
SELECT *,
    (coalesce(lead(first_day) OVER one_filter - 1, (SELECT max(partition_day) FROM decisions))
        - last_day)::INT AS silent_days,
    lead(first_day) OVER one_filter IS NULL AS is_last
FROM runs
WINDOW one_filter AS (PARTITION BY site_code, filter_id ORDER BY first_day)
