SELECT ad_id, site_code, filter_id, filter_version, filter_body, filter_default_decision,
    local_at AS trigger_timestamp, strftime(local_at, '%-H') AS hours,
    strftime(local_at, '%Y') AS year, strftime(local_at, '%m') AS month,
    strftime(local_at, '%d') AS day
FROM trigger_match_rows WHERE decision = 'reject' AND local_at IS NOT NULL
