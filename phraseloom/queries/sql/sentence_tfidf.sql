SELECT sid, term_id, term, tf, tfidf FROM (${sentence_weights})
