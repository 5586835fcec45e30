SELECT body_key, list(DISTINCT filter_id ORDER BY filter_id) AS filter_ids,
    count(DISTINCT site_code) AS sites, count(DISTINCT body) AS spellings, count(*) AS match_count
FROM (
    SELECT site_code, filter_id, array_to_string(pieces[3:-2], '|') AS body,
        trim(regexp_replace(lower(body), '[ \t\r\n]+', ' ', 'g'), ' ') AS body_key
    FROM trigger_match_rows WHERE site_code IS NOT NULL AND len(pieces) >= 4
)
WHERE body_key <> ''
GROUP BY ALL HAVING count(DISTINCT filter_id) >= 2
