SELECT site_code, filter_id, filter_version, filter_body, filter_default_decision, year, month, day,
    filter_detection, filter_detection_only,
    100 * (1 - filter_detection_only / nullif(filter_detection, 0)) AS coverage
FROM scores
