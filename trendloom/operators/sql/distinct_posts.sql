distinct_posts AS (
    SELECT DISTINCT
        * REPLACE (make_timestamp(epoch_us(posted_at)) AS posted_at),
        make_timestamp(epoch_us(posted_at))::DATE AS post_date
    FROM posts
)
