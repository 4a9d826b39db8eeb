WITH h AS (SELECT * FROM analysed_reviews ORDER BY review_id LIMIT 5)
SELECT review_id, bank, rating, sentiment_label,
       CASE WHEN review_id = (SELECT min(review_id) FROM h) THEN substring(review, 1, 100) END AS sample
FROM h ORDER BY review_id
