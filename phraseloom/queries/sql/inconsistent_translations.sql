WITH choices AS (
    SELECT text, lang, translation, count(*) AS uses, min(sid) AS first_sid
    FROM (${sentence_languages})
    WHERE text IS NOT NULL AND translation IS NOT NULL
    GROUP BY text, lang, translation
)
SELECT text, lang, count(*) AS variants, sum(uses)::BIGINT AS sentence_count,
    first(translation ORDER BY uses DESC, first_sid) AS usual_translation, max(uses) AS usual_count
FROM choices
GROUP BY text, lang
HAVING variants > 1
