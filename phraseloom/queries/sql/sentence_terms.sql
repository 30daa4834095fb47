WITH texts AS (SELECT sid AS id, txt['en'] AS text FROM corpus_sentences WHERE txt['en'] IS NOT NULL)
SELECT id AS sid, terms FROM (${text_terms})
