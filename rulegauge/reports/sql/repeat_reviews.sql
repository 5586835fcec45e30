SELECT site_code, filter_id, count(*) AS reviews, count(*) FILTER (is_repeat) AS repeats,
    count(*) FILTER (is_repeat AND moderator_decision = 'reject') AS repeats_rejected,
    repeats / reviews AS repeat_share
FROM (
    SELECT site_code, moderator_decision, unnest(filter_set) AS filter_id,
        lag(moderator_decision) OVER one_ad = 'accept'
            AND lag(trigger_at) OVER one_ad <> trigger_at
            AND lag(filter_set) OVER one_ad = filter_set AS is_repeat
    FROM review_rows
    WINDOW one_ad AS (PARTITION BY ad_id, site_code ORDER BY action_at)
)
GROUP BY site_code, filter_id
