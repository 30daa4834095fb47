-- The terms of each row of a table texts(id, text).
WITH word_lists AS (${text_words})
SELECT id, terms FROM (${word_terms})
