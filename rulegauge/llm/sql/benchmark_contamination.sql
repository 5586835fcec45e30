WITH texts AS (
    SELECT false AS is_item, doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT true, NULL, item_id::VARCHAR, text FROM benchmark
), worded AS MATERIALIZED (
    SELECT row_number() OVER () AS text_id, is_item, doc_id, item_id,
        regexp_extract_all(
            translate(
                coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
        len(words) AS n_words
    FROM texts
), placed AS (
    SELECT * EXCLUDE (words), unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM worded
), widths AS (
    SELECT DISTINCT least(n_words, 10) AS width FROM placed WHERE is_item
), runs AS (
    SELECT is_item, doc_id, item_id, place, width,
        string_agg(word, ' ') OVER (
            PARTITION BY text_id, width ORDER BY place
            ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING) AS run
    FROM placed JOIN widths ON NOT is_item OR width = least(n_words, 10)
    QUALIFY place + width - 1 <= n_words
), hit_words AS (
    SELECT doc.doc_id, item.item_id, unnest(range(doc.place, doc.place + doc.width)) AS place
    FROM runs doc JOIN runs item ON doc.run = item.run AND item.is_item AND NOT doc.is_item
)
SELECT doc_id, n_words, count(DISTINCT hit.place) AS n_hit, count(DISTINCT hit.item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT hit.item_id, ',' ORDER BY hit.item_id), ''))
        AS items_sha256,
    n_hit > 0 AS contaminated
FROM worded LEFT JOIN hit_words hit USING (doc_id)
WHERE NOT is_item
GROUP BY doc_id, n_words
