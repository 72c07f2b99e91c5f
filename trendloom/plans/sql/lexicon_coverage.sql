-- uses: post_texts, text_scores
WITH words AS (SELECT text, count(*) AS n FROM scored_words GROUP BY text),
terms AS (SELECT text, list(term) AS terms FROM text_hits GROUP BY text)
SELECT
    lang,
    count(*) AS n_posts,
    count(*) FILTER (text_scores.n_hits = 0) AS n_unscored,
    coalesce(sum(n), 0)::BIGINT AS n_words,
    sum(text_scores.n_hits)::BIGINT AS n_hits,
    list_unique(flatten(list(terms.terms)))::BIGINT AS n_terms,
    sum(text_scores.n_hits) / sum(n) AS coverage
FROM distinct_posts JOIN text_scores USING (text) LEFT JOIN words USING (text) LEFT JOIN terms USING (text)
GROUP BY lang
