WITH bags AS (SELECT request_id AS id, terms FROM (${request_terms})),
model AS (SELECT * FROM (${document_frequencies}) WHERE df > 3)
SELECT id AS request_id, vector_size, term_ids, weights FROM (${sparse_vectors})
