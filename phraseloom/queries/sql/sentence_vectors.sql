WITH bags AS (SELECT sid AS id, terms FROM (${sentence_terms})),
model AS (SELECT * FROM (${document_frequencies}) WHERE df > 1)
SELECT id AS sid, vector_size, term_ids, weights, norm FROM (${sparse_vectors})
