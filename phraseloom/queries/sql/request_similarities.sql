-- Every request and sentence above the threshold.
WITH bags AS (SELECT request_id AS id, terms FROM (${request_terms})),
model AS (SELECT * FROM (${document_frequencies}) WHERE df > 1)
SELECT a.id AS request_id, b.sid, round(sum(a.unit * b.unit), 6) AS sim
FROM (${term_weights}) a JOIN (${sentence_weights}) b USING (term_id)
GROUP BY a.id, b.sid
HAVING sim > 0.3
