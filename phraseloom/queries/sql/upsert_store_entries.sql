WITH winners AS (
    SELECT * FROM store_writes
    WHERE op = 'set' AND doc_key IS NOT NULL AND body IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY doc_key ORDER BY written_at DESC, write_id DESC) = 1
)
SELECT doc_key, coalesce(winners.body, entries.body) AS body,
    CASE WHEN write_id IS NULL THEN 'kept' WHEN entries.body IS NULL THEN 'inserted' ELSE 'replaced' END AS action,
    write_id
FROM store_entries entries FULL JOIN winners USING (doc_key)
