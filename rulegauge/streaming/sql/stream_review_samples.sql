SELECT site_code, filter_id, filter_version,
    (row_number() OVER (PARTITION BY site_code, filter_id, filter_version
        ORDER BY trigger_at DESC, ad_id, action_at))::INT AS place,
    ad_id, trigger_at, action_at
FROM version_reviews WHERE moderator_decision = 'accept'
QUALIFY place <= 5
