SELECT site_code, filter_id, filter_version,
    count(*) FILTER (moderator_decision = 'accept') AS accepted,
    count(*) FILTER (moderator_decision = 'edit') AS edited,
    count(*) FILTER (moderator_decision = 'reject') AS rejected,
    count(*) FILTER (moderator_decision = 'autoreject') AS autorejected,
    accepted / nullif(accepted + edited + rejected, 0) AS accept_ratio,
    edited / nullif(accepted + edited + rejected, 0) AS edit_ratio,
    rejected / nullif(accepted + edited + rejected, 0) AS reject_ratio,
    avg(date_diff_min::BIGINT) AS mean_latency_min
FROM hits GROUP BY site_code, filter_id, filter_version
