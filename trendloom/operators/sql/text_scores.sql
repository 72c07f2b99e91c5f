-- uses: cleaned_texts
scored_words AS (
    SELECT text, word, lag(word) OVER (PARTITION BY text ORDER BY place) AS word_before
    FROM (
        SELECT text, generate_subscripts(words, 1) AS place, unnest(words) AS word
        FROM (SELECT text, regexp_extract_all(lower(cleaned), '\pL+') AS words FROM cleaned_texts)
    )
),
text_hits AS (
    SELECT
        text,
        hit.term,
        least(1, greatest(-1, hit.polarity / 1000
            * if(modifier.neg <> 0, -0.5, coalesce(modifier.intensity / 1000, 1)))) AS polarity,
        least(1, greatest(0, hit.subjectivity / 1000
            * if(modifier.neg = 0, modifier.intensity / 1000, 1))) AS subjectivity
    FROM scored_words
    JOIN lexicon hit ON hit.term = word AND hit.neg = 0
    LEFT JOIN lexicon modifier ON modifier.term = word_before
),
text_scores AS (
    SELECT
        text,
        count(term) AS n_hits,
        coalesce(avg(polarity), 0) AS polarity,
        coalesce(avg(subjectivity), 0) AS subjectivity
    FROM texts LEFT JOIN text_hits USING (text)
    GROUP BY text
)
