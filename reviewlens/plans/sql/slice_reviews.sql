WITH busiest AS (
  SELECT bank FROM analysed_reviews WHERE bank IS NOT NULL GROUP BY bank ORDER BY count(*) DESC, bank LIMIT 1
)
SELECT review_id, review, rating, date, bank, source, sentiment_label, sentiment_score, identified_theme
FROM analysed_reviews WHERE bank = (SELECT bank FROM busiest)
