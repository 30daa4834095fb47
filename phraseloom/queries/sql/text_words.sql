-- The words of each row of a table texts(id, text).
WITH found AS (
    SELECT id, regexp_extract_all(
        regexp_replace(coalesce(text, ''), '[\p{Han}\p{Hiragana}]', ' \0 ', 'g'),
        '(?:[\pL\pM]+(?:[.:''’][\pL\pM]+)*|[\p{Nd}_]+)+|[\p{Han}\p{Hiragana}]'
    ) AS words
    FROM texts
), lowered AS (
    SELECT id, [
        regexp_replace(lower(w), '[''’]s$', '') FOR w IN words IF length(w) <= 255 AND trim(w, '_') <> ''
    ] AS words
    FROM found
)
SELECT id, [w FOR w IN words IF w NOT IN (
    'a', 'an', 'and', 'are', 'as', 'at', 'be', 'but', 'by', 'for', 'if', 'in', 'into', 'is', 'it', 'no', 'not', 'of',
    'on', 'or', 'such', 'that', 'the', 'their', 'then', 'there', 'these', 'they', 'this', 'to', 'was', 'will', 'with'
)] AS words
FROM lowered
