-- uses: post_texts, cleaned_texts
SELECT
    array_to_string(regexp_extract_all(lower(cleaned_without_hashtags), '\pL+'), ' ') AS wording,
    count(*) AS n_posts,
    count(DISTINCT user_id) AS n_authors,
    count(*) FILTER (text LIKE 'RT @%') AS n_reposts,
    first(post_id ORDER BY posted_at, post_id) AS first_post_id,
    min(posted_at) AS first_seen,
    max(posted_at) AS last_seen
FROM distinct_posts JOIN cleaned_texts USING (text)
WHERE wording <> ''
GROUP BY wording
HAVING n_authors >= 3
