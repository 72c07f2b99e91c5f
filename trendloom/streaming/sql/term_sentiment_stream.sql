-- uses: message_texts, text_terms, text_scores
WITH mentions AS (SELECT * FROM messages JOIN text_terms USING (text) JOIN text_scores USING (text))
SELECT
    date_trunc('minute', record_ts) AS window_start,
    date_trunc('minute', record_ts) + INTERVAL 1 MINUTE AS window_end,
    term,
    count(*) AS n_messages,
    avg(polarity) AS avg_polarity
FROM mentions
WHERE window_end <= (SELECT max(record_ts) - INTERVAL 1 MINUTE FROM mentions)
GROUP BY ALL
