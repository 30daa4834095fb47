WITH pieces AS (
    SELECT sid AS id, string_split_regex(
        txt['en'], '</?(?:uicontrol|wintitle|xref|filepath|codeph|menucascade)(?:[ /](?:[^>"]|"[^"]*")*)?>'
    ) AS between_tags
    FROM corpus_sentences
    WHERE txt['en'] IS NOT NULL
), texts AS (SELECT id, array_to_string(between_tags, ' ') AS text FROM pieces)
SELECT id AS sid, terms, (len(between_tags) - 1)::INT AS tags_removed FROM (${text_terms}) JOIN pieces USING (id)
