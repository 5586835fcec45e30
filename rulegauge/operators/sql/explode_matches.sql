SELECT ad_id, site_code, match_index, match_text FROM trigger_match_rows
