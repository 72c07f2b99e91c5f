-- uses: segment_texts, text_scores
SELECT post_id, segment_no::INT AS segment_no, text AS segment, polarity, subjectivity
FROM segments JOIN text_scores USING (text)
