term_names AS (
    SELECT DISTINCT array_to_string(regexp_extract_all(lower(term), '[^ ]+'), ' ') AS term
    FROM track_terms
    WHERE regexp_matches(track_terms.term, '[^ ]')
),
lowered_texts AS MATERIALIZED (SELECT text, lower(text) AS lowered FROM texts),
contained_words AS MATERIALIZED (
    SELECT text, lowered, term, word
    FROM lowered_texts
    JOIN (SELECT term, unnest(string_split(term, ' ')) AS word FROM term_names)
        ON contains(lowered, word)
),
text_terms AS (
    SELECT text, term
    FROM contained_words
    GROUP BY text, term
    HAVING len(string_split(term, ' ')) = count_if(
        CASE
            WHEN word IN regexp_extract_all(lowered, '[\pL\p{Nd}_]+') THEN true
            WHEN word IN string_split(lowered, ' ') THEN true
            ELSE regexp_matches(
                lowered, '(^|[^\pL\p{Nd}_])' || regexp_escape(word) || '($|[^\pL\p{Nd}_])'
            )
        END
    )
)
