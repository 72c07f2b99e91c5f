-- Compares all documents that share a shingle, and follows the links as far as they lead.
WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), places AS (
    SELECT row_id, place, list(word) OVER (
        PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    ) AS onward
    FROM (SELECT row_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts)
), shingles AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY row_id) AS size
    FROM (
        SELECT DISTINCT row_id, array_to_string(onward, ' ') AS shingle
        FROM places
        WHERE len(onward) = 5 OR place = 1
    )
), links AS MATERIALIZED (
    SELECT a.row_id AS near, b.row_id AS far
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY a.row_id, b.row_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reachable AS (
    SELECT row_id, doc_id AS reached FROM texts
    UNION
    SELECT far, reached FROM reachable JOIN links ON near = row_id
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id,
       doc_id IS NOT DISTINCT FROM component_id AS kept
FROM texts
JOIN (SELECT row_id, min(reached) AS component_id FROM reachable GROUP BY row_id) USING (row_id)
LEFT JOIN (SELECT DISTINCT row_id, size FROM shingles) USING (row_id)
