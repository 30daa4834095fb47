SELECT term, max(place) AS term_id, count(*) AS line_count
FROM (SELECT term, row_number() OVER (ORDER BY line_id) - 1 AS place FROM glossary_terms WHERE term IS NOT NULL)
GROUP BY term
