SELECT ad_id, site_code, source, embedded_list AS match_list FROM verdicts
