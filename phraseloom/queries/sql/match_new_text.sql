SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY sim DESC, sid)::INT AS rank, sid, sim,
    txt['en'] AS matched_text
FROM (${request_similarities}) JOIN corpus_sentences USING (sid)
QUALIFY rank <= 5
