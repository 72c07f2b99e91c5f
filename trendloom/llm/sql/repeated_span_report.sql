-- Counts the 200-byte string at every byte. Texts are spelled in hex, two digits to a byte, and cut
-- into blocks of 200 bytes, so that each string lies within a block and the next.
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, hex(encode(coalesce(text, ''))) AS digits
    FROM documents
), blocks AS (
    SELECT row_id, generate_subscripts(cut, 1) AS number, unnest(cut) AS block
    FROM (SELECT row_id, regexp_extract_all(digits, '.{1,400}') AS cut FROM texts)
), starts AS (
    SELECT row_id, number, unnest(range(length(block) // 2)) AS shift,
           concat(block, lead(block) OVER (PARTITION BY row_id ORDER BY number)) AS two_blocks
    FROM blocks
), strings AS (
    SELECT row_id, 200 * number + shift AS place, left(onward, 2) AS byte,
           CASE WHEN length(onward) = 400 THEN md5_number(onward) END AS digest
    FROM (SELECT *, substr(two_blocks, 2 * shift + 1, 400) AS onward FROM starts)
), bytes AS (
    SELECT row_id, place, byte,
           max(uses) OVER (PARTITION BY row_id ORDER BY place ROWS 199 PRECEDING) > 1 AS removed
    FROM (SELECT *, count(digest) OVER (PARTITION BY digest) AS uses FROM strings)
), totals AS (
    SELECT row_id, count(*) AS n_bytes, count(*) FILTER (removed) AS n_removed,
           count(*) FILTER (removed AND NOT follows_removed) AS n_spans,
           string_agg(byte, '' ORDER BY place) FILTER (NOT removed) AS kept
    FROM (
        SELECT *, lag(removed, 1, false) OVER (PARTITION BY row_id ORDER BY place) AS follows_removed
        FROM bytes
    )
    GROUP BY row_id
)
SELECT doc_id, coalesce(n_bytes, 0) AS n_bytes, coalesce(n_removed, 0) AS n_removed,
       coalesce(n_spans, 0) AS n_spans, sha256(unhex(coalesce(kept, ''))) AS kept_sha256
FROM texts LEFT JOIN totals USING (row_id)
