WITH slots AS (
    SELECT source, verdict, unnest(elements) AS element,
        (generate_subscripts(elements, 1) - 1)::INT AS slot
    FROM (
        SELECT source, row_number() OVER () AS verdict, others_json -> '$[*]' AS elements
        FROM verdicts WHERE source <> 'ad-filters'
    )
),
found AS (
    SELECT *, json_array_length(element -> ('$.extra.' || key_name)) AS list_length,
        if(key_name = 'matchesComressed', slot = 0, slot IN (1, 2, 3)) AS readable
    FROM (SELECT *, unnest(['matchesCompressed', 'matchesComressed']) AS key_name FROM slots)
    WHERE json_exists(element, '$.extra.' || key_name)
)
SELECT source, slot, key_name, count(*) AS entries, sum(list_length)::BIGINT AS match_count,
    sum(if(readable AND slot = slot_read, list_length, 0))::BIGINT AS matches_read
FROM (SELECT *, min(slot) FILTER (readable) OVER (PARTITION BY verdict) AS slot_read FROM found)
GROUP BY ALL
