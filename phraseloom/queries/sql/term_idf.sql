SELECT term, df, idf FROM (${document_frequencies}) WHERE df > 1
