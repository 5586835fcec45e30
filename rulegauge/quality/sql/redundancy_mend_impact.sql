SELECT site_code, filter_id,
    sum(if(mended, 0, hit_count))::BIGINT AS hits,
    sum(if(mended, hit_count, 0))::BIGINT AS mended_hits,
    sum(if(mended, 0, filter_detection))::BIGINT AS detections,
    sum(if(mended, filter_detection, 0))::BIGINT AS mended_detections,
    sum(if(mended, 0, filter_false_positive_only))::BIGINT AS sole_false_positives,
    sum(if(mended, filter_false_positive_only, 0))::BIGINT AS mended_sole_false_positives
FROM scorecards GROUP BY ALL
