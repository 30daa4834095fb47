WITH cells AS (
    SELECT row_id, place, weight / sqrt(sum(weight * weight) OVER (PARTITION BY place)) AS unit
    FROM (SELECT row_id, generate_subscripts(weights, 1) - 1 AS place, unnest(weights) AS weight FROM dense_term_rows)
    WHERE isfinite(weight) AND weight <> 0
)
SELECT a.place::INT AS i, b.place::INT AS j, count(*) AS shared_rows, sum(a.unit * b.unit) AS sim
FROM cells a JOIN cells b ON a.row_id = b.row_id AND a.place < b.place
GROUP BY a.place, b.place
