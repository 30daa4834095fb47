WITH weights AS (${topic_weights}),
pairs AS (
    SELECT a.uri, b.uri AS similar_uri, round(sum(a.unit * b.unit), 6) AS sim
    FROM weights a JOIN weights b ON a.term = b.term AND a.uri <> b.uri
    GROUP BY a.uri, b.uri
    HAVING sim > 0.3
)
SELECT uri, row_number() OVER (PARTITION BY uri ORDER BY sim DESC, similar_uri)::INT AS rank, similar_uri, sim
FROM pairs
QUALIFY rank <= 5
