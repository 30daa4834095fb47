-- The terms of each row of a table word_lists(id, words): Porter stems without digits or periods.
-- A y that acts as a consonant is written Y until the last step.
WITH marked AS (
    SELECT DISTINCT word, regexp_replace(word, '(^|[aeiouy])y', '\1Y', 'g') AS w
    FROM (SELECT unnest(words) AS word FROM word_lists)
), step_1a AS (
    SELECT word, CASE
        WHEN regexp_full_match(w, '.*(sses|ies)') THEN left(w, -2)
        WHEN regexp_full_match(w, '.*[^s]s') THEN left(w, -1)
        ELSE w END AS w
    FROM marked
), step_1b AS (
    SELECT word, CASE
        WHEN regexp_full_match(w, '.*[aeiouy][^aeiouy].*eed') THEN left(w, -1)
        WHEN ends_with(w, 'eed') OR NOT regexp_full_match(w, '.*[aeiouy].*(ed|ing)') THEN w
        WHEN regexp_full_match(stem, '.*(at|bl|iz)') THEN stem || 'e'
        WHEN regexp_full_match(stem, '.*[^aeiouylsz]') AND lower(stem[-1]) = lower(stem[-2]) THEN left(stem, -1)
        WHEN regexp_full_match(stem, '[^aeiouy]+[aeiouy][^aeiouywxY]') THEN stem || 'e'
        ELSE stem END AS w
    FROM (SELECT *, regexp_replace(w, '(ed|ing)$', '') AS stem FROM step_1a)
), step_1c AS (
    SELECT word, regexp_replace(w, '([aeiouy].*)[yY]$', '\1i') AS w FROM step_1b
), step_2 AS (
    SELECT word, CASE WHEN suffix <> '' AND regexp_full_match(left(w, -length(suffix)), '.*[aeiouy][^aeiouy].*')
        THEN left(w, -length(suffix)) || MAP {
            'ational': 'ate', 'tional': 'tion', 'enci': 'ence', 'anci': 'ance', 'izer': 'ize', 'bli': 'ble',
            'alli': 'al', 'entli': 'ent', 'eli': 'e', 'ousli': 'ous', 'ization': 'ize', 'ation': 'ate', 'ator': 'ate',
            'alism': 'al', 'iveness': 'ive', 'fulness': 'ful', 'ousness': 'ous', 'aliti': 'al', 'iviti': 'ive',
            'biliti': 'ble', 'logi': 'log'
        }[suffix] ELSE w END AS w
    FROM (
        SELECT *, regexp_extract(w, '(ational|tional|enci|anci|izer|bli|alli|entli|eli|ousli|ization|ation|ator|'
            || 'alism|iveness|fulness|ousness|aliti|iviti|biliti|logi)$') AS suffix
        FROM step_1c
    )
), step_3 AS (
    SELECT word, CASE WHEN suffix <> '' AND regexp_full_match(left(w, -length(suffix)), '.*[aeiouy][^aeiouy].*')
        THEN left(w, -length(suffix)) || regexp_extract(suffix, '^(ic|al)') ELSE w END AS w
    FROM (SELECT *, regexp_extract(w, '(icate|ative|alize|iciti|ical|ful|ness)$') AS suffix FROM step_2)
), step_4 AS (
    SELECT word, CASE
        WHEN regexp_full_match(stem, '(.*[aeiouy][^aeiouy]){2}.*') AND NOT regexp_full_match(w, '.*[^st]ion') THEN stem
        ELSE w END AS w
    FROM (
        SELECT *, regexp_replace(
            w, '(al|ance|ence|er|ic|able|ible|ant|ement|ment|ent|ion|ou|ism|ate|iti|ous|ive|ize)$', ''
        ) AS stem
        FROM step_3
    )
), step_5a AS (
    SELECT word, CASE
        WHEN regexp_full_match(w, '.*[aeiouy][^aeiouy].*e')
            AND NOT regexp_full_match(w, '[^aeiouy]+[aeiouy][^aeiouywxY]e')
        THEN left(w, -1) ELSE w END AS w
    FROM step_4
), stems AS (
    SELECT word, CASE
        WHEN length(word) <= 2 THEN word
        WHEN ends_with(w, 'll') AND regexp_full_match(w, '(.*[aeiouy][^aeiouy]){2}.*')
            THEN replace(left(w, -1), 'Y', 'y')
        ELSE replace(w, 'Y', 'y') END AS term
    FROM step_5a
), term_lists AS (
    SELECT id, list(term ORDER BY place) AS terms
    FROM (SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM word_lists)
    JOIN stems USING (word)
    WHERE NOT regexp_matches(term, '[0-9.]')
    GROUP BY id
)
SELECT id, coalesce(terms, []) AS terms FROM word_lists LEFT JOIN term_lists USING (id)
