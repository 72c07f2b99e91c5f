-- uses: messages
texts AS (
    SELECT text FROM (SELECT text FROM messages UNION SELECT extended ->> '$.full_text' FROM messages)
    WHERE text IS NOT NULL
)
