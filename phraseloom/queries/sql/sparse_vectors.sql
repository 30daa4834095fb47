-- The sparse vectors of a table bags(id, terms) under a table model(term, term_id, idf).
SELECT id, (SELECT count(*) FROM (${term_dictionary})) AS vector_size, coalesce(term_ids, []) AS term_ids,
    coalesce(weights, []) AS weights, coalesce(norm, 0) AS norm
FROM bags LEFT JOIN (
    SELECT id, list(term_id ORDER BY term_id) AS term_ids, list(tfidf ORDER BY term_id) AS weights,
        sqrt(sum(tfidf * tfidf ORDER BY term_id)) AS norm
    FROM (${term_weights})
    GROUP BY id
) USING (id)
