-- uses: post_texts, text_scores
WITH verdicts AS (
    SELECT post_id, sign(sum(rating))::INT AS label, sign(round(any_value(polarity), 9))::INT AS predicted
    FROM distinct_posts JOIN text_scores USING (text) JOIN sentiment_labels USING (post_id)
    GROUP BY post_id
)
SELECT
    label, predicted,
    count(post_id) AS n_posts,
    count(post_id) / nullif(sum(count(post_id)) OVER (PARTITION BY label), 0) AS share
FROM (SELECT label, unnest([-1, 0, 1]) AS predicted FROM (SELECT unnest([-1, 0, 1]) AS label))
LEFT JOIN verdicts USING (label, predicted)
GROUP BY label, predicted
