SELECT site_code, filter_id,
    (row_number() OVER (PARTITION BY site_code ORDER BY accepted DESC, filter_id))::INT AS place,
    reviews, accepted, wasted_reviews,
    wasted_reviews / sum(wasted_reviews) OVER (PARTITION BY site_code) AS waste_share
FROM (
    SELECT site_code, filter_id, count(*) AS reviews,
        count(*) FILTER (moderator_decision = 'accept') AS accepted,
        sum(1 / len(filter_set)) FILTER (moderator_decision = 'accept') AS wasted_reviews
    FROM filter_reviews GROUP BY ALL
)
WHERE accepted > 0
QUALIFY place <= 10
