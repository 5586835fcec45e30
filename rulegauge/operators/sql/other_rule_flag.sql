SELECT ad_id, site_code, source, rules_json, other_rule FROM verdicts
