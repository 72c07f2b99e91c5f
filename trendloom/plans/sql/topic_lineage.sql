-- uses: stored_topics
WITH RECURSIVE nodes AS (
    SELECT
        run_id, window_start, topic,
        list(DISTINCT token) AS words,
        dense_rank() OVER (PARTITION BY run_id ORDER BY window_start) AS number
    FROM stored_topics
    WHERE token IS NOT NULL AND topic IS NOT NULL
    GROUP BY run_id, window_start, topic
),
candidates AS (
    SELECT
        node.run_id, node.window_start, node.topic, node.number,
        earlier.topic AS candidate,
        len(list_intersect(node.words, earlier.words)) AS n_both,
        list_unique(node.words || earlier.words) AS n_either
    FROM nodes node
    LEFT JOIN nodes earlier ON earlier.run_id = node.run_id AND earlier.number = node.number - 1
),
linked AS (
    SELECT
        run_id, window_start, topic, number,
        first(candidate ORDER BY n_both / n_either DESC, candidate) FILTER (3 * n_both >= n_either) AS parent_topic
    FROM candidates
    GROUP BY run_id, window_start, topic, number
),
lineage AS (
    SELECT *, window_start AS origin_start, topic AS origin_topic, 0 AS age FROM linked WHERE parent_topic IS NULL
    UNION ALL
    SELECT child.*, origin_start, origin_topic, age + 1
    FROM lineage parent
    JOIN linked child
        ON child.run_id = parent.run_id AND child.number = parent.number + 1 AND child.parent_topic = parent.topic
)
SELECT * EXCLUDE (number) FROM lineage
