SELECT ad_id, site_code, action AS moderator_decision, received_at AS action_at, partition_day,
    local_at AS action_local
FROM actions WHERE is_final
