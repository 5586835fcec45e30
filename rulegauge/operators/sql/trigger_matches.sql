SELECT ad_id, site_code, filter_decision, match_index,
    filter_id, filter_version, filter_body, filter_default_decision,
    trigger_at, local_at AS trigger_local, hour(local_at)::INT AS local_hour
FROM trigger_match_rows
