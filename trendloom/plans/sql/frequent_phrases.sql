-- uses: post_texts, text_words
WITH pairs AS (
    SELECT post_id, word AS word_1, lead(word) OVER (PARTITION BY post_id ORDER BY place) AS word_2
    FROM distinct_posts JOIN text_words USING (text)
    QUALIFY word_2 IS NOT NULL
),
counts AS (SELECT word_1, word_2, count(*) AS n_uses, count(DISTINCT post_id) AS n_posts FROM pairs GROUP BY ALL)
SELECT
    *,
    n_uses * sum(n_uses) OVER ()
        / (sum(n_uses) OVER (PARTITION BY word_1) * sum(n_uses) OVER (PARTITION BY word_2)) AS lift
FROM counts
QUALIFY n_posts >= 3
