-- The run of 03-31 purges the samples of the run before it, and finds two days of stored hits.
-- The run of 04-01 spares March and adds to it.
SELECT * FROM daily_totals WHERE partition_day BETWEEN DATE '2024-03-30' AND DATE '2024-04-01'
UNION ALL
SELECT 'filter_review_samples', hit_date, site_code, count(*), count(DISTINCT filter_id),
    count(DISTINCT ad_id)
FROM (
    SELECT hit_date, site_code, filter_id, ad_id FROM ranked_accepts
    WHERE hit_date IN (DATE '2024-03-30', DATE '2024-03-31')
    QUALIFY row_number() OVER (
        PARTITION BY site_code, filter_id, filter_version ORDER BY recency_rank) <= 5
    UNION ALL
    SELECT hit_date, site_code, filter_id, ad_id FROM samples_by_run
    WHERE run_date = DATE '2024-04-01'
)
GROUP BY ALL
