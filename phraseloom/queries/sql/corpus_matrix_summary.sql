WITH sentences AS (${sentence_terms}), vocabulary AS (${document_frequencies}), weights AS (${sentence_weights})
SELECT count(*) AS sentence_count,
    coalesce(sum(len(terms)), 0)::BIGINT AS term_occurrences,
    (SELECT count(*) FROM vocabulary) AS dictionary_size,
    (SELECT count(*) FROM vocabulary WHERE df > 1) AS matrix_rows,
    coalesce(max(sid) + 1, 0) AS matrix_columns,
    (SELECT count(*) FROM weights) AS nonzero_cells,
    count(*) - (SELECT count(DISTINCT sid) FROM weights) AS empty_vectors,
    (SELECT coalesce(max(df), 0) FROM vocabulary WHERE df > 1) AS max_df
FROM sentences
