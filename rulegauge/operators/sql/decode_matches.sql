SELECT ad_id, site_code, source, decision, moderation_category, received, year, month, day,
    match_list
FROM decisions
