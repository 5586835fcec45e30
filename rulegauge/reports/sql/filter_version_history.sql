WITH moments AS (
    SELECT site_code, filter_id, trigger_at, max(filter_version) AS filter_version
    FROM trigger_match_rows
    WHERE trigger_at IS NOT NULL AND site_code IS NOT NULL AND filter_version IS NOT NULL
    GROUP BY ALL
),
marked AS (
    SELECT *, filter_version IS DISTINCT FROM lag(filter_version)
        OVER (PARTITION BY site_code, filter_id ORDER BY trigger_at) AS opens
    FROM moments
),
numbered AS (
    SELECT *, (sum(opens::INT) OVER (PARTITION BY site_code, filter_id ORDER BY trigger_at))::INT
        AS period
    FROM marked
)
SELECT site_code, filter_id, period, filter_version, min(trigger_at) AS valid_from,
    lead(min(trigger_at)) OVER (PARTITION BY site_code, filter_id ORDER BY period) AS valid_to,
    count(*) AS instants,
    period > min(period) OVER (PARTITION BY site_code, filter_id, filter_version) AS seen_before
FROM numbered GROUP BY site_code, filter_id, period, filter_version
