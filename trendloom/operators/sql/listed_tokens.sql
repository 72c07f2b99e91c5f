-- uses: word_stems
listed_tokens AS (
    SELECT stem AS token, min(topic) AS topic
    FROM topic_lists JOIN word_stems ON word = lower(term)
    WHERE topic IS NOT NULL
    GROUP BY stem
)
