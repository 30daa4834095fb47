WITH phrases AS (
    WITH texts AS (SELECT line_id AS id, term AS text FROM glossary_terms)
    SELECT id AS line_id, ' ' || array_to_string(terms, ' ') || ' ' AS phrase FROM (${text_terms}) WHERE len(terms) > 0
), sentences AS (SELECT sid, ' ' || array_to_string(terms, ' ') || ' ' AS line FROM (${sentence_terms})),
uses AS (SELECT line_id, sid FROM phrases JOIN sentences ON contains(line, phrase))
SELECT line_id, count(sid) AS sentence_count, coalesce(min(sid, 5), []) AS first_sids
FROM glossary_terms LEFT JOIN uses USING (line_id)
GROUP BY line_id
