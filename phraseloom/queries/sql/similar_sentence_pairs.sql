WITH wordings AS (SELECT min(sid) AS sid, count(*) AS copies FROM corpus_sentences GROUP BY txt['en'])
SELECT a.sid AS i, b.sid AS j, sim, a.copies AS copies_i, b.copies AS copies_j
FROM (${sentence_similarities}) pairs
JOIN wordings a ON a.sid = pairs.sid
JOIN wordings b ON b.sid = pairs.similar_sid
WHERE pairs.sid < pairs.similar_sid
