SELECT hashtag, count(*) AS n_rows, avg(polarity) AS avg_polarity, sum(polarity) AS sum_polarity
FROM (SELECT hashtag, avg_polarity AS polarity FROM sentiment_store ORDER BY row_id DESC LIMIT 60)
GROUP BY hashtag
