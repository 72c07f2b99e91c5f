-- uses: unlinked_texts
cleaned_texts AS (
    SELECT
        text,
        variants[1] AS cleaned,
        regexp_replace(variants[2], '#[A-Za-z]{2,}', '', 'g') AS cleaned_without_hashtags
    FROM (
        SELECT
            text,
            list_transform(
                [trim(unlinked, '[]link'), unlinked.regexp_replace('^\[link\]', '').regexp_replace('\[link\]$', '')],
                lambda t: regexp_replace(t, 'RT[\t-\r\x{85}\pZ]@[A-Za-z][A-Za-z0-9_-]+', '', 'g')
                    .regexp_replace('@[A-Za-z][A-Za-z0-9_-]+', '', 'g')
                    .regexp_replace('([^[:^punct:]#\\]|•|â)+', ' ', 'g')
                    .regexp_replace('[0-9]', '', 'g')
            ) AS variants
        FROM unlinked_texts
    )
)
