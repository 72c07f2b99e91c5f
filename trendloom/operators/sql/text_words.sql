-- uses: cleaned_texts
text_words AS (
    SELECT text, place, lower(regexp_replace(piece, '\PL', '', 'g')) AS word
    FROM (
        SELECT text, generate_subscripts(pieces, 1) AS place, unnest(pieces) AS piece
        FROM (SELECT text, regexp_extract_all(cleaned, '[^\t-\r\x{85}\pZ]+') AS pieces FROM cleaned_texts)
    )
    WHERE word <> '' AND word NOT IN (SELECT lower(term) FROM stop_words WHERE term IS NOT NULL)
)
