SELECT site_code, filter_decision, local_date, len(sorted) AS reviews, list_avg(sorted) AS mean_min,
    sorted[(50 * reviews + 99) // 100] AS p50_min,
    sorted[(90 * reviews + 99) // 100] AS p90_min,
    sorted[(99 * reviews + 99) // 100] AS p99_min,
    sorted[-1] AS max_min
FROM (
    SELECT site_code, filter_decision, local_at::DATE AS local_date,
        list(latency_min ORDER BY latency_min) AS sorted
    FROM review_rows WHERE local_at IS NOT NULL GROUP BY ALL
)
