WITH days AS (
    SELECT partition_day AS run_date FROM decisions UNION SELECT partition_day FROM verdicts
),
checked AS (
    SELECT run_date, 'filter_hits' AS load_name, count(partition_day) AS rows_checked,
        count(*) FILTER (bad_list) AS bad_lists,
        count(received) FILTER (time_zone IS NOT NULL AND trigger_at IS NULL) AS bad_times
    FROM days LEFT JOIN triggers ON partition_day BETWEEN run_date - 1 AND run_date
    GROUP BY ALL
    UNION ALL
    SELECT run_date, 'filter_redundancy', count(partition_day), count(*) FILTER (bad_list), 0
    FROM days LEFT JOIN (FROM verdicts WHERE source = 'ad-filters') ON partition_day = run_date
    GROUP BY ALL
)
SELECT *, bad_lists = 0 AND bad_times = 0 AS may_load FROM checked
