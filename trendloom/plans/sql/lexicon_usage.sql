-- uses: post_texts, cleaned_texts
WITH words AS (
    SELECT post_id, unnest(regexp_extract_all(lower(cleaned), '\pL+')) AS term
    FROM distinct_posts JOIN cleaned_texts USING (text)
)
SELECT
    term,
    term = lower(term) AND regexp_full_match(term, '\pL+') AS can_match,
    count(post_id) AS n_uses,
    count(DISTINCT post_id) AS n_posts
FROM lexicon LEFT JOIN words USING (term)
GROUP BY term
