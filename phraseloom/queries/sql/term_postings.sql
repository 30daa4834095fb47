SELECT term_id, term, (SELECT max(sid) + 1 FROM corpus_sentences WHERE txt['en'] IS NOT NULL) AS vector_size,
    list(sid ORDER BY sid) AS sids, list(tfidf ORDER BY sid) AS weights
FROM (${sentence_weights})
GROUP BY term_id, term
