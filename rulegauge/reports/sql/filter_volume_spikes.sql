WITH calendar AS (
    SELECT unnest(generate_series(min(partition_day), max(partition_day), INTERVAL 1 DAY))::DATE
        AS partition_day
    FROM decisions
),
grid AS (
    SELECT site_code, filter_id, partition_day, coalesce(firings, 0) AS n
    FROM (FROM (SELECT DISTINCT site_code, filter_id FROM daily_firings), calendar)
    LEFT JOIN daily_firings USING (site_code, filter_id, partition_day)
),
judged AS (
    SELECT *, count(*) OVER past AS days_before, sum(n) OVER past AS total,
        7 * sum(n * n) OVER past - total * total AS spread, 7 * n - total AS excess
    FROM grid
    WINDOW past AS (PARTITION BY site_code, filter_id ORDER BY partition_day
        ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT site_code, filter_id, partition_day, n AS firings, total / 7 AS baseline_mean,
    sqrt(spread / 49) AS baseline_sd, if(excess > 0, 'up', 'down') AS direction
FROM judged WHERE days_before = 7 AND abs(excess) >= 35 AND excess * excess > 9 * spread
