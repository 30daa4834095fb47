-- Both directions of every pair of different sentences above the threshold.
WITH weights AS (${sentence_weights})
SELECT a.sid, b.sid AS similar_sid, round(sum(a.unit * b.unit), 6) AS sim
FROM weights a JOIN weights b ON a.term_id = b.term_id AND a.sid <> b.sid
GROUP BY a.sid, b.sid
HAVING sim > 0.3
