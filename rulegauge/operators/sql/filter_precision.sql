SELECT site_code, filter_id, filter_version, filter_body, filter_default_decision, year, month, day,
    hit_count, 100 * (1 - avg_filter_false_positive) AS precision_pct
FROM scorecards WHERE NOT mended
