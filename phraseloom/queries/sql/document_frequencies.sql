-- Every term, however rare, with the number of sentences that hold it.
WITH sentences AS (${sentence_terms})
SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_id, count(DISTINCT sid) AS df,
    (SELECT count(*) FROM sentences) / count(DISTINCT sid) AS idf
FROM (SELECT sid, unnest(terms) AS term FROM sentences)
GROUP BY term
