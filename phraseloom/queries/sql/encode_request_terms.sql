WITH requests AS (${request_terms}),
occurrences AS (SELECT request_id, unnest(terms) AS term, generate_subscripts(terms, 1) AS place FROM requests)
SELECT request_id,
    coalesce(list(term_id ORDER BY place) FILTER (term_id IS NOT NULL), []) AS term_ids,
    coalesce(list(term ORDER BY place) FILTER (term_id IS NOT NULL), []) AS decoded,
    coalesce(list(term ORDER BY place) FILTER (term_id IS NULL AND term IS NOT NULL), []) AS unknown_terms
FROM requests LEFT JOIN occurrences USING (request_id) LEFT JOIN (${term_dictionary}) USING (term)
GROUP BY request_id
