WITH slots AS (${sentence_languages})
SELECT gap.sid, lang, donor.sid AS donor_sid, donor.translation
FROM slots gap JOIN slots donor USING (uri, text, lang)
WHERE gap.translation IS NULL AND donor.translation IS NOT NULL AND donor.doc_id < gap.doc_id
QUALIFY row_number() OVER (PARTITION BY gap.sid, lang ORDER BY donor.doc_id DESC, donor.sid) = 1
