-- Looks for every window of every item at every word of every document.
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, is_item, doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT false AS is_item, doc_id, text FROM documents
        UNION ALL BY NAME
        SELECT true AS is_item, item_id::VARCHAR AS item_id, text FROM benchmark
    )
), places AS (
    SELECT *, list(word) OVER (
        PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    ) AS onward
    FROM (
        SELECT row_id, is_item, item_id, generate_subscripts(words, 1) AS place, unnest(words) AS word
        FROM texts
    )
), windows AS (
    SELECT item_id, len(onward) AS size, array_to_string(onward, ' ') AS wording
    FROM places
    WHERE is_item AND (len(onward) = 10 OR place = 1)
), passages AS (
    SELECT row_id, place, array_to_string(onward[1:size], ' ') AS wording
    FROM places JOIN (SELECT DISTINCT size FROM windows) ON size <= len(onward)
    WHERE NOT is_item
), found AS (
    SELECT row_id, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (
        SELECT row_id, item_id, unnest(range(place, place + size)) AS hit
        FROM passages JOIN windows USING (wording)
    )
    GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (row_id)
WHERE NOT is_item
