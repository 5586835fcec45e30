SELECT site_code, filter_id, filter_version,
    count(*) FILTER (moderator_decision = 'accept') AS accepted,
    count(*) FILTER (moderator_decision = 'edit') AS edited,
    count(*) FILTER (moderator_decision = 'reject') AS rejected,
    count(*) FILTER (moderator_decision = 'autoreject') AS autorejected,
    count(DISTINCT ad_id) AS ads,
    coalesce(sum(filter_detection), 0)::BIGINT AS detections,
    coalesce(sum(filter_detection_only), 0)::BIGINT AS sole_detections,
    coalesce(sum(filter_false_positive_only), 0)::BIGINT AS false_positives,
    100 * detections / nullif(detections + false_positives, 0) AS precision_pct,
    100 * (detections - sole_detections) / nullif(detections, 0) AS coverage_pct
FROM (FROM hits UNION ALL BY NAME FROM scores)
WHERE year || month || day BETWEEN '20240329' AND '20240403'
GROUP BY site_code, filter_id, filter_version
