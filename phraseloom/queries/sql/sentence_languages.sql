-- One row per sentence and target language; an empty text counts as missing.
SELECT sid, uri, doc_id, lang, nullif(txt['en'], '') AS text, nullif(txt[lang], '') AS translation
FROM (SELECT *, unnest(['ja', 'de', 'fr']) AS lang FROM corpus_sentences)
