SELECT * EXCLUDE (mended, rejected),
    rejected::INT AS filter_detection,
    (rejected AND NOT scored AND NOT co_detected)::INT AS filter_detection_only,
    (ad_id IS NOT NULL AND NOT rejected)::INT AS filter_fp
FROM verdict_hits WHERE NOT mended
