SELECT row_id, hashtag, avg_polarity FROM sentiment_store ORDER BY row_id DESC LIMIT 60
