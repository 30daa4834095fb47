WITH slots AS (${sentence_languages})
SELECT gap.sid, gap.lang, source.sid AS source_sid, sim, source.translation AS suggestion
FROM (${sentence_similarities}) pairs
JOIN slots gap ON gap.sid = pairs.sid AND gap.translation IS NULL
JOIN slots source ON source.sid = pairs.similar_sid AND source.lang = gap.lang AND source.translation IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY gap.sid, gap.lang ORDER BY sim DESC, source.sid) = 1
