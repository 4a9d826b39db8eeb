WITH facts AS (SELECT a.review_id, b.bank_id, substring(a.review, 1, 2000) AS review_text, a.rating, a.date AS review_date,
       a.sentiment_label, CASE WHEN isnan(a.sentiment_score) THEN NULL ELSE a.sentiment_score END AS sentiment_score,
       a.identified_theme, a.source
FROM analysed_reviews a JOIN banks b ON b.bank_name = a.bank)
SELECT * FROM reviews
UNION ALL
SELECT (SELECT coalesce(max(review_id), 0) FROM reviews) + row_number() OVER (ORDER BY review_id) AS review_id,
       bank_id, review_text, rating, review_date, sentiment_label, sentiment_score, identified_theme, source
FROM facts
