SELECT site_code, filter_id, date_trunc('hour', trigger_at) AS hour_start, count(*) AS firings,
    count(*) FILTER (decision IN ('premoderate', 'postmoderate')) AS queued,
    count(*) FILTER (decision = 'reject') AS autorejected
FROM firing_rows WHERE trigger_at IS NOT NULL GROUP BY ALL
