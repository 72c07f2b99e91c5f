-- uses: scored_tags
SELECT
    tag,
    count(*) FILTER (round(polarity, 9) > 0) AS n_positive,
    count(*) FILTER (round(polarity, 9) < 0) AS n_negative,
    count(*) FILTER (round(polarity, 9) = 0) AS n_neutral,
    stddev_pop(polarity) AS spread,
    2 * least(n_positive, n_negative) / count(*) AS division
FROM scored_tags
GROUP BY tag
HAVING count(*) >= 3
