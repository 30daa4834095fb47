SELECT txt['en'] AS text, min(sid) AS first_sid, count(*) AS sentence_count, count(DISTINCT doc_id) AS document_count,
    count(DISTINCT uri) AS topic_count
FROM corpus_sentences
WHERE txt['en'] <> ''
GROUP BY txt['en']
HAVING topic_count > 1
