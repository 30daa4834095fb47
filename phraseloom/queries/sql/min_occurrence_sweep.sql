WITH sentences AS (${sentence_terms}),
cells AS (
    SELECT DISTINCT sid, term, df
    FROM (SELECT sid, unnest(terms) AS term FROM sentences) JOIN (${document_frequencies}) USING (term)
)
SELECT min_occurrence, count(DISTINCT term) AS kept_terms, count(term) AS nonzero_cells,
    (SELECT count(*) FROM sentences) - count(DISTINCT sid) AS empty_vectors
FROM (SELECT unnest([0, 1, 2, 3, 5, 10]) AS min_occurrence) LEFT JOIN cells ON df > min_occurrence
GROUP BY min_occurrence
