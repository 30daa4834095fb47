SELECT write_id, doc_key, try_cast(
    CASE WHEN entries.body IS NULL THEN 0
        WHEN regexp_full_match(entries.body, '-?[0-9]{1,18}') THEN entries.body::BIGINT END
    + sum(amount) OVER (PARTITION BY doc_key ORDER BY written_at, write_id) AS BIGINT
) AS new_value
FROM (SELECT DISTINCT * FROM store_writes) LEFT JOIN store_entries entries USING (doc_key)
WHERE op = 'incr' AND doc_key IS NOT NULL AND amount IS NOT NULL
