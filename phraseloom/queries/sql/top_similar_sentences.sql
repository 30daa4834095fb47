SELECT sid, row_number() OVER (PARTITION BY sid ORDER BY sim DESC, similar_sid)::INT AS rank, similar_sid, sim
FROM (${sentence_similarities})
QUALIFY rank <= 5
