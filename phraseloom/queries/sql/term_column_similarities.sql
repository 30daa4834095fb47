WITH bags AS (SELECT sid AS id, terms FROM (${sentence_terms})),
model AS (SELECT * FROM (${document_frequencies}) WHERE df > 3),
cells AS (
    SELECT id, term_id, term, tfidf / sqrt(sum(tfidf * tfidf) OVER (PARTITION BY term_id)) AS weight
    FROM (${term_weights})
)
SELECT a.term_id AS i, b.term_id AS j, a.term AS term_i, b.term AS term_j, sum(a.weight * b.weight) AS sim
FROM cells a JOIN cells b ON a.id = b.id AND a.term_id < b.term_id
GROUP BY a.term_id, b.term_id, a.term, b.term
