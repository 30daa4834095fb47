WITH known AS (${term_dictionary}),
first_uses AS (
    SELECT *
    FROM (SELECT request_id, unnest(terms) AS term, generate_subscripts(terms, 1) AS place FROM (${request_terms}))
    ANTI JOIN known USING (term)
    QUALIFY row_number() OVER (PARTITION BY term ORDER BY request_id, place) = 1
)
SELECT term, term_id, NULL::BIGINT AS first_request_id FROM known
UNION ALL
SELECT term, (SELECT count(*) FROM known) + row_number() OVER (ORDER BY request_id, place) - 1, request_id
FROM first_uses
