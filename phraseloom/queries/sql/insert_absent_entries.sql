WITH firsts AS (
    SELECT *, count(*) OVER (PARTITION BY doc_key) AS writes
    FROM (SELECT DISTINCT * FROM store_writes)
    WHERE op = 'add' AND doc_key IS NOT NULL AND body IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY doc_key ORDER BY written_at, write_id) = 1
)
SELECT doc_key, coalesce(entries.body, firsts.body) AS body,
    CASE WHEN entries.body IS NULL THEN write_id END AS write_id,
    coalesce(writes, 0) - (entries.body IS NULL)::INT AS refused
FROM store_entries entries FULL JOIN firsts USING (doc_key)
