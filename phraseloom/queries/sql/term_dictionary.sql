SELECT term, term_id FROM (${document_frequencies})
