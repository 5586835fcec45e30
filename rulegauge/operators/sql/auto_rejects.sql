SELECT ad_id, site_code, filter_decision, trigger_at, partition_day, match_list,
    'autoreject' AS moderator_decision
FROM triggers WHERE decision = 'reject'
