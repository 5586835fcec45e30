WITH shares AS (
    SELECT *, firings / sum(firings) OVER (PARTITION BY site_code, partition_day) AS part
    FROM daily_firings
)
SELECT site_code, partition_day, sum(a.firings)::BIGINT AS firings,
    sum(abs(coalesce(a.part, 0) - coalesce(b.part, 0))) / 2 AS drift,
    count(*) FILTER (b.part IS NULL) AS started_filters,
    count(*) FILTER (a.part IS NULL) AS stopped_filters
FROM shares a
FULL JOIN (SELECT * REPLACE (partition_day + 1 AS partition_day) FROM shares) b
    USING (site_code, filter_id, partition_day)
GROUP BY ALL
HAVING count(a.part) > 0 AND count(b.part) > 0
