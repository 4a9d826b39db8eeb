SELECT review_id, review, rating, date, bank, source, sentiment_label, sentiment_score,
       identified_theme FROM analysed_reviews
