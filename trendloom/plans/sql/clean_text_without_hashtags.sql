-- uses: post_texts, cleaned_texts
SELECT post_id, cleaned_without_hashtags AS text_cleaned FROM posts LEFT JOIN cleaned_texts USING (text)
