WITH versions AS (
    SELECT uri, doc_id, list_distinct(list(txt['en'])) AS texts FROM corpus_sentences GROUP BY uri, doc_id
), steps AS (
    SELECT *, lag(doc_id) OVER history AS previous_doc_id, coalesce(lag(texts) OVER history, []) AS previous_texts
    FROM versions
    WINDOW history AS (PARTITION BY uri ORDER BY doc_id)
)
SELECT uri, doc_id, previous_doc_id, kept, len(texts) - kept AS added, len(previous_texts) - kept AS removed
FROM (SELECT *, len(list_intersect(texts, previous_texts)) AS kept FROM steps)
