SELECT site_code, match_text,
    CASE WHEN match_text IS NULL THEN 'null' WHEN len(pieces) < 4 THEN 'short' ELSE 'piped' END
        AS problem,
    filter_id, filter_version,
    if(len(pieces) > 4, array_to_string(pieces[3:-2], '|'), NULL) AS full_body,
    if(len(pieces) > 4, pieces[-1], NULL) AS true_default_decision,
    count(*) AS occurrences
FROM trigger_match_rows WHERE len(pieces) IS DISTINCT FROM 4
GROUP BY ALL
