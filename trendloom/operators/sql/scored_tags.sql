-- uses: post_texts, text_scores, post_tags
scored_tags AS (SELECT * FROM post_tags JOIN text_scores USING (text))
