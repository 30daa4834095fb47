SELECT term_id, term, count(tfidf) AS nonzeros,
    coalesce(sum(tfidf), 0) / (SELECT count(*) FROM (${sentence_terms})) AS mean_weight,
    coalesce(max(tfidf), 0) AS max_weight, sqrt(coalesce(sum(tfidf * tfidf), 0)) AS norm
FROM (${term_dictionary}) LEFT JOIN (${sentence_tfidf}) USING (term_id, term)
GROUP BY term_id, term
