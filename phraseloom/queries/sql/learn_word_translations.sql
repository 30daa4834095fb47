WITH examples AS (
    SELECT DISTINCT lang, txt['en'] AS source, txt[lang] AS target
    FROM (SELECT txt, unnest(['de', 'fr']) AS lang FROM corpus_sentences)
    WHERE source IS NOT NULL AND target IS NOT NULL
), texts AS (SELECT DISTINCT unnest([source, target]) AS id, id AS text FROM examples),
held AS (SELECT DISTINCT id, unnest(words) AS word FROM (${text_words})),
sources AS (SELECT *, count(*) OVER (PARTITION BY lang, word) AS uses FROM examples JOIN held ON id = source),
targets AS (SELECT *, count(*) OVER (PARTITION BY lang, word) AS uses FROM examples JOIN held ON id = target)
SELECT lang, s.word, t.word AS translation, count(*) AS together, 2 * together / (s.uses + t.uses) AS dice
FROM sources s JOIN targets t USING (lang, source, target)
WHERE s.uses >= 3
GROUP BY lang, s.word, t.word, s.uses, t.uses
QUALIFY row_number() OVER (PARTITION BY lang, s.word ORDER BY dice DESC, t.word) = 1
