SELECT min(sid) AS first_sid, lang, text, translation, count(*) AS sentence_count
FROM (${sentence_languages})
WHERE NOT regexp_matches(text || translation, '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]')
GROUP BY lang, text, translation
