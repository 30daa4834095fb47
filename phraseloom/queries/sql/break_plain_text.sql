WITH normalised AS (
    SELECT doc_id, regexp_replace(
        regexp_replace(text, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[ \t\n\x0B\f\r]+', ' ', 'g'
    ) AS text
    FROM documents
), broken AS (
    SELECT doc_id, string_split(replace(text, '. ', '.' || chr(10)), chr(10)) AS pieces FROM normalised WHERE text <> ''
)
SELECT doc_id, (generate_subscripts(pieces, 1) - 1)::INT AS ord, unnest(pieces) AS text FROM broken
