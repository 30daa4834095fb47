-- The unit vectors of the newest version of each topic. The number of topics cancels out of them.
WITH newest AS (SELECT sid, uri FROM corpus_sentences QUALIFY doc_id = max(doc_id) OVER (PARTITION BY uri)),
bags AS (SELECT uri AS id, flatten(list(terms)) AS terms FROM newest JOIN (${sentence_terms}) USING (sid) GROUP BY uri),
model AS (
    SELECT term, NULL AS term_id, 1 / count(DISTINCT id) AS idf
    FROM (SELECT id, unnest(terms) AS term FROM bags)
    GROUP BY term
    HAVING count(DISTINCT id) > 1
)
SELECT id AS uri, term, unit FROM (${term_weights})
