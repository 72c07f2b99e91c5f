-- uses: text_words
/* Porter's steps, one at a time. A y that is a consonant is written Y. */
known_words AS (SELECT word FROM text_words UNION SELECT lower(term) FROM topic_lists),
marked_words AS MATERIALIZED (
    SELECT word, regexp_replace(word, '(^|[aeiouy])y', '\1Y', 'g') AS w
    FROM known_words
    WHERE regexp_full_match(word, '[a-z]{3,}')
),
after_plurals AS MATERIALIZED (
    SELECT word, CASE
        WHEN regexp_matches(w, '(sses|ies)$') THEN w[:-3]
        WHEN regexp_matches(w, '[^s]s$') THEN w[:-2]
        ELSE w END AS w
    FROM marked_words
),
after_participles AS MATERIALIZED (
    SELECT word, CASE
        WHEN w LIKE '%eed' THEN if(regexp_matches(w[:-4], '[aeiouy][^aeiouy]'), w[:-2], w)
        WHEN rest = w OR NOT regexp_matches(rest, '[aeiouy]') THEN w
        WHEN regexp_matches(rest, '(at|bl|iz)$') THEN rest || 'e'
        WHEN rest[-1] = rest[-2] AND regexp_matches(rest, '[^aeiouylsz]$') THEN rest[:-2]
        WHEN regexp_full_match(rest, '[^aeiouy]+[aeiouy][^aeiouywxY]') THEN rest || 'e'
        ELSE rest END AS w
    FROM (SELECT *, regexp_replace(w, '(ed|ing)$', '') AS rest FROM after_plurals)
),
after_final_y AS MATERIALIZED (
    SELECT word, regexp_replace(w, '([aeiouy].*)[yY]$', '\1i') AS w FROM after_participles
),
after_double_suffixes AS MATERIALIZED (
    SELECT word, if(rest <> w AND regexp_matches(rest, '[aeiouy][^aeiouy]'), rest || rules[w[length(rest) + 1:]], w) AS w
    FROM (
        SELECT
            *,
            MAP {
                'ational': 'ate', 'tional': 'tion', 'enci': 'ence', 'anci': 'ance', 'izer': 'ize',
                'abli': 'able', 'alli': 'al', 'entli': 'ent', 'eli': 'e', 'ousli': 'ous',
                'ization': 'ize', 'ation': 'ate', 'ator': 'ate', 'alism': 'al', 'iveness': 'ive',
                'fulness': 'ful', 'ousness': 'ous', 'aliti': 'al', 'iviti': 'ive', 'biliti': 'ble'
            } AS rules,
            regexp_replace(w, '(' || array_to_string(map_keys(rules), '|') || ')$', '') AS rest
        FROM after_final_y
    )
),
after_single_suffixes AS MATERIALIZED (
    SELECT word, if(rest <> w AND regexp_matches(rest, '[aeiouy][^aeiouy]'), rest || rules[w[length(rest) + 1:]], w) AS w
    FROM (
        SELECT
            *,
            MAP {'icate': 'ic', 'ative': '', 'alize': 'al', 'iciti': 'ic', 'ical': 'ic', 'ful': '', 'ness': ''} AS rules,
            regexp_replace(w, '(' || array_to_string(map_keys(rules), '|') || ')$', '') AS rest
        FROM after_double_suffixes
    )
),
after_last_suffixes AS MATERIALIZED (
    SELECT word, CASE
        WHEN w = rest || 'ion' AND NOT regexp_matches(rest, '[st]$') THEN w
        WHEN len(regexp_extract_all(rest, '[aeiouy][^aeiouy]')) > 1 THEN rest
        ELSE w END AS w
    FROM (
        SELECT *, regexp_replace(
            w, '(al|ance|ence|er|ic|able|ible|ant|ement|ment|ent|ion|ou|ism|ate|iti|ous|ive|ize)$', ''
        ) AS rest
        FROM after_single_suffixes
    )
),
after_final_e AS MATERIALIZED (
    SELECT word, measure, if(
        w LIKE '%e' AND (measure > 1 OR measure = 1 AND NOT regexp_matches(w, '[^aeiouy][aeiouy][^aeiouywxY]e$')),
        w[:-2], w
    ) AS w
    FROM (SELECT *, len(regexp_extract_all(w, '[aeiouy][^aeiouy]')) AS measure FROM after_last_suffixes)
),
word_stems AS (
    SELECT word, coalesce(lower(if(measure > 1 AND w LIKE '%ll', w[:-2], w)), word) AS stem
    FROM known_words LEFT JOIN after_final_e USING (word)
)
