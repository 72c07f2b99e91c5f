SELECT row_id, token, token_count, topic FROM topic_store ORDER BY row_id DESC LIMIT 60
