WITH thresholds AS (SELECT unnest([30, 40, 50, 60, 70, 80, 90]) AS threshold_percent),
partners AS (
    SELECT threshold_percent, sid, count(*) AS partners
    FROM (${sentence_similarities}) JOIN thresholds ON sim > threshold_percent / 100
    GROUP BY threshold_percent, sid
)
SELECT threshold_percent, coalesce(sum(partners) // 2, 0)::BIGINT AS pair_count, count(sid) AS matched_sentences,
    sum(least(coalesce(partners, 0), 5))::BIGINT AS stored_neighbours
FROM thresholds LEFT JOIN partners USING (threshold_percent)
GROUP BY threshold_percent
