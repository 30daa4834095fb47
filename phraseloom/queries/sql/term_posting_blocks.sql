SELECT term_id, term, floor(sid / 65536)::BIGINT AS block, list(sid ORDER BY sid) AS sids,
    list(tfidf ORDER BY sid) AS weights
FROM (${sentence_weights})
GROUP BY term_id, term, block
