-- uses: post_texts, unlinked_texts
WITH stages AS (
    SELECT
        text,
        trim(unlinked, '[]link') AS links,
        regexp_replace(links, 'RT[\t-\r\x{85}\pZ]@[A-Za-z][A-Za-z0-9_-]+', '', 'g')
            .regexp_replace('@[A-Za-z][A-Za-z0-9_-]+', '', 'g') AS handles,
        regexp_replace(handles, '([^[:^punct:]#\\]|•|â)+', ' ', 'g') AS punctuation,
        regexp_replace(punctuation, '[0-9]', '', 'g') AS digits,
        regexp_replace(digits, '#[A-Za-z]{2,}', '', 'g') AS hashtags
    FROM unlinked_texts
),
changes AS (
    SELECT
        text,
        unnest(['links', 'handles', 'punctuation', 'digits', 'hashtags']) AS step,
        unnest([text, links, handles, punctuation, digits]) AS given,
        unnest([links, handles, punctuation, digits, hashtags]) AS made
    FROM stages
)
SELECT
    step,
    count(*) AS n_posts,
    count(*) FILTER (given <> made) AS n_changed,
    sum(length(given) - length(made))::BIGINT AS n_characters_removed
FROM changes JOIN distinct_posts USING (text)
GROUP BY step
