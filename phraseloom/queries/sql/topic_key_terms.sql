WITH pools AS (
    SELECT uri, term, df, idf, count(*) AS occurrences
    FROM (SELECT sid, unnest(terms) AS term FROM (${sentence_terms}))
    JOIN corpus_sentences USING (sid)
    JOIN (${term_idf}) USING (term)
    GROUP BY uri, term, df, idf
)
SELECT uri, row_number() OVER (PARTITION BY uri ORDER BY occurrences / df DESC, term)::INT AS rank, term, occurrences,
    occurrences / sum(occurrences) OVER (PARTITION BY uri) * idf AS weight
FROM pools
QUALIFY rank <= 10
