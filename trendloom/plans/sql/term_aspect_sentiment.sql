-- uses: post_tokens, listed_tokens, text_terms, text_scores
WITH tracked AS (
    SELECT post_id, term, polarity
    FROM distinct_posts JOIN text_terms USING (text) JOIN text_scores USING (text)
),
whole_terms AS (SELECT term, count(*) AS n, avg(polarity) AS mood FROM tracked GROUP BY term),
aspects AS (SELECT DISTINCT post_id, topic FROM post_tokens JOIN listed_tokens USING (token))
SELECT
    term, topic,
    count(*) AS n_posts,
    count(*) / n AS share,
    avg(polarity) AS avg_polarity,
    avg(polarity) - mood AS versus_term
FROM tracked JOIN aspects USING (post_id) JOIN whole_terms USING (term)
GROUP BY term, topic, n, mood
