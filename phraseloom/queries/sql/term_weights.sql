-- The weights of a table bags(id, terms) under a table model(term, term_id, idf); unit is scaled to length 1.
WITH counted AS (
    SELECT id, term, term_id, idf, count(*) / sum(count(*)) OVER (PARTITION BY id) AS tf
    FROM (SELECT id, unnest(terms) AS term FROM bags) JOIN model USING (term)
    GROUP BY id, term, term_id, idf
)
SELECT id, term, term_id, tf, tf * idf AS tfidf, tf * idf / sqrt(sum(pow(tf * idf, 2)) OVER (PARTITION BY id)) AS unit
FROM counted
