SELECT DISTINCT site_code, filter_id, partition_day,
    (sum(filter_detection) OVER past_week)::BIGINT AS detections,
    (sum(filter_detection_only) OVER past_week)::BIGINT AS sole_detections,
    (sum(filter_false_positive_only) OVER past_week)::BIGINT AS false_positives,
    100 * detections / nullif(detections + false_positives, 0) AS precision_pct,
    100 * (detections - sole_detections) / nullif(detections, 0) AS coverage_pct
FROM scorecards
WHERE NOT mended AND site_code IS NOT NULL AND filter_id IS NOT NULL
WINDOW past_week AS (
    PARTITION BY site_code, filter_id ORDER BY partition_day RANGE INTERVAL 6 DAYS PRECEDING
)
