-- uses: post_texts, text_scores
SELECT post_id, n_hits, polarity, subjectivity FROM distinct_posts LEFT JOIN text_scores USING (text)
