SELECT ad_id, site_code, match_index, match_text,
    filter_id, filter_version, filter_body, filter_default_decision
FROM trigger_match_rows
