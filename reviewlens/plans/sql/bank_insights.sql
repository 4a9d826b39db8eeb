WITH c AS (
  SELECT bank, identified_theme, count(*) AS review_count FROM analysed_reviews
  WHERE bank IS NOT NULL AND identified_theme IS NOT NULL GROUP BY bank, identified_theme
), r AS (
  SELECT *, row_number() OVER (PARTITION BY bank ORDER BY review_count DESC, identified_theme) AS position FROM c
), f AS (
  SELECT bank, count(*) AS total_reviews, avg(rating) AS avg_rating,
         count(*) FILTER (WHERE sentiment_label = 'positive') AS positive_count,
         count(*) FILTER (WHERE sentiment_label = 'negative') AS negative_count
  FROM analysed_reviews WHERE bank IS NOT NULL GROUP BY bank
), t AS (
  SELECT bank, list({'theme': identified_theme, 'count': review_count} ORDER BY position) AS top_themes
  FROM r WHERE position <= 3 GROUP BY bank
)
SELECT f.bank, f.total_reviews, f.avg_rating, f.positive_count,
       f.positive_count * 100.0 / f.total_reviews AS positive_pct, f.negative_count,
       f.negative_count * 100.0 / f.total_reviews AS negative_pct,
       coalesce(t.top_themes, []) AS top_themes
FROM f LEFT JOIN t ON t.bank = f.bank
