WITH texts AS (SELECT DISTINCT request_id AS id, text FROM match_requests)
SELECT id AS request_id, terms FROM (${text_terms})
