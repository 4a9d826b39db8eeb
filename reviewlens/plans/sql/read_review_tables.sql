SELECT r.review_id, r.bank_id, r.review_text, r.rating, r.review_date, r.sentiment_label,
       r.sentiment_score, r.identified_theme, r.source, b.bank_name
FROM reviews r LEFT JOIN banks b ON b.bank_id = r.bank_id
