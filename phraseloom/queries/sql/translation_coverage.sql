SELECT uri, lang, doc_id, count(text) AS english_count, count(text || translation) AS translated_count,
    translated_count / nullif(english_count, 0) AS coverage
FROM (SELECT * FROM (${sentence_languages}) QUALIFY doc_id = max(doc_id) OVER (PARTITION BY uri))
GROUP BY uri, lang, doc_id
