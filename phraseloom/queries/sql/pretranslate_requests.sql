WITH requests AS (SELECT DISTINCT * FROM match_requests),
candidates AS (
    SELECT request_id, 'exact' AS match_kind, sid, 1::DOUBLE AS sim
    FROM requests JOIN corpus_sentences ON text = txt['en']
    UNION ALL
    SELECT request_id, 'fuzzy', sid, sim FROM (${request_similarities})
), chosen AS (
    SELECT request_id, match_kind, sid, sim, txt[target_lang] AS translation
    FROM candidates JOIN requests USING (request_id) JOIN corpus_sentences USING (sid)
    WHERE txt['en'] <> '' AND txt[target_lang] <> ''
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY match_kind, sim DESC, sid) = 1
)
SELECT request_id, coalesce(match_kind, 'none') AS match_kind, sid, sim, translation
FROM requests LEFT JOIN chosen USING (request_id)
