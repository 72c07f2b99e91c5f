-- uses: scored_tags
WITH hourly AS (
    SELECT tag, date_trunc('hour', posted_at) AS hour_start, count(*) AS n_posts, avg(polarity) AS avg_polarity
    FROM scored_tags
    GROUP BY ALL
)
SELECT hourly.*, count(*) AS n_before, avg(polarity) AS avg_before, avg_polarity - avg(polarity) AS shift
FROM hourly JOIN scored_tags earlier
    ON earlier.tag = hourly.tag AND posted_at >= hour_start - INTERVAL 24 HOUR AND posted_at < hour_start
WHERE n_posts >= 3
GROUP BY hourly.tag, hour_start, n_posts, avg_polarity
HAVING n_before >= 3 AND abs(round(shift, 9)) >= 0.25
