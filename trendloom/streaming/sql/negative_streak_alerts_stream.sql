-- uses: window_moods
WITH negative AS (SELECT * FROM window_moods WHERE round(avg_polarity, 9) < 0)
SELECT
    opening.hashtag,
    opening.window_start AS streak_start,
    max(member.window_end) AS alert_at,
    sum(member.n_messages)::BIGINT AS n_messages,
    sum(member.n_messages * member.avg_polarity) / sum(member.n_messages) AS avg_polarity
FROM negative opening
ANTI JOIN negative earlier ON earlier.hashtag = opening.hashtag AND earlier.window_end = opening.window_start
JOIN negative member ON member.hashtag = opening.hashtag
    AND member.window_start BETWEEN opening.window_start AND opening.window_start + INTERVAL 10 SECOND
GROUP BY opening.hashtag, opening.window_start
HAVING count(*) = 3
