WITH c AS (
  SELECT bank, identified_theme, count(*) AS review_count FROM analysed_reviews
  WHERE bank IS NOT NULL AND identified_theme IS NOT NULL GROUP BY bank, identified_theme
), r AS (
  SELECT *, row_number() OVER (PARTITION BY bank ORDER BY review_count DESC, identified_theme) AS position FROM c
), f AS (
  SELECT bank, count(review) AS total_reviews, avg(rating) AS avg_rating, avg(sentiment_score) AS avg_sentiment,
         count(*) FILTER (WHERE sentiment_label = 'positive') * 100.0 / count(*) AS pct_positive,
         count(*) FILTER (WHERE sentiment_label = 'negative') * 100.0 / count(*) AS pct_negative
  FROM analysed_reviews WHERE bank IS NOT NULL GROUP BY bank
)
SELECT f.bank, f.total_reviews,
       round_even(f.avg_rating * 100, 0) / 100 AS avg_rating,
       round_even(f.avg_sentiment * 100, 0) / 100 AS avg_sentiment,
       round_even(f.pct_positive * 100, 0) / 100 AS pct_positive,
       round_even(f.pct_negative * 100, 0) / 100 AS pct_negative,
       r.identified_theme AS top_theme
FROM f LEFT JOIN r ON r.bank = f.bank AND r.position = 1
