SELECT site_code, filter_id, filter_version, filter_body, filter_default_decision,
    min(trigger_at) OVER one_version AS first_seen, trigger_at AS last_seen,
    count(*) OVER one_version AS match_count
FROM trigger_match_rows
WHERE trigger_at IS NOT NULL AND site_code IS NOT NULL AND filter_version IS NOT NULL
WINDOW one_version AS (PARTITION BY site_code, filter_id, filter_version)
QUALIFY row_number() OVER (one_version ORDER BY trigger_at DESC, match_text DESC) = 1
