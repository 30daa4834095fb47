WITH weights AS (SELECT sid, doc_id, term_id, unit FROM (${sentence_weights}) JOIN corpus_sentences USING (sid))
SELECT a.sid AS i, b.sid AS j, doc_id, count(*) AS shared_terms, sum(a.unit * b.unit) AS sim
FROM weights a JOIN weights b USING (doc_id, term_id)
WHERE a.sid < b.sid
GROUP BY a.sid, b.sid, doc_id
