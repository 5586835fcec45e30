WITH named AS (
    SELECT ad_id, site_code, list_transform(
        list_filter(json_extract(try_cast(rules_json AS JSON), '$[*]'),
            lambda e: json_type(e) = 'VARCHAR'),
        lambda e: e ->> '$') AS found
    FROM verdicts WHERE has_ad
),
per_ad AS (
    SELECT ad_id, site_code,
        coalesce(array_to_string(list_sort(list_distinct(flatten(list(found)))), '+'), '')
            AS detectors
    FROM named GROUP BY ad_id, site_code
)
SELECT site_code, detectors, count(*) AS ads, count(was_rejected) AS rejected_ads,
    count(was_rejected) / count(*) AS reject_rate
FROM per_ad LEFT JOIN ever_rejected USING (ad_id, site_code)
GROUP BY ALL
