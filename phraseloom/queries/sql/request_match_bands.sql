WITH texts AS (SELECT DISTINCT request_id AS id, batch_id, text FROM match_requests)
SELECT batch_id,
    CASE WHEN match_kind <> 'fuzzy' THEN match_kind WHEN sim >= 0.95 THEN 'high' WHEN sim >= 0.75 THEN 'medium'
        ELSE 'low' END AS band,
    count(*) AS request_count, sum(len(words))::BIGINT AS word_count
FROM texts JOIN (${text_words}) USING (id) JOIN (${pretranslate_requests}) ON request_id = id
GROUP BY batch_id, band
