WITH forms AS (
    SELECT form, count(*) AS uses FROM (SELECT unnest(words) AS form FROM (${sentence_words})) GROUP BY form
), word_lists AS (SELECT form AS id, [form] AS words FROM forms)
SELECT terms[1] AS term, list(form ORDER BY form) AS forms, first(form ORDER BY uses DESC, form) AS display_form,
    sum(uses)::BIGINT AS occurrences
FROM (${word_terms}) JOIN forms ON form = id
WHERE len(terms) > 0
GROUP BY term
