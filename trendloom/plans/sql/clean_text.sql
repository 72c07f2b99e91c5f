-- uses: post_texts, cleaned_texts
SELECT post_id, cleaned AS text_cleaned FROM posts LEFT JOIN cleaned_texts USING (text)
