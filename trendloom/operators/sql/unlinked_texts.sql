unlinked_texts AS (
    SELECT
        text,
        text
            .regexp_replace('http[^\t-\r\x{85}\pZ]+', '', 'g')
            .regexp_replace('bit[^\n]ly/[^\t-\r\x{85}\pZ]+', '', 'g') AS unlinked
    FROM texts
)
