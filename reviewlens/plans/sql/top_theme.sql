WITH c AS (
  SELECT bank, identified_theme, count(*) AS review_count FROM analysed_reviews
  WHERE bank IS NOT NULL AND identified_theme IS NOT NULL GROUP BY bank, identified_theme
), r AS (
  SELECT *, row_number() OVER (PARTITION BY bank ORDER BY review_count DESC, identified_theme) AS position FROM c
)
SELECT b.bank, r.identified_theme AS top_theme, r.review_count
FROM (SELECT DISTINCT bank FROM analysed_reviews WHERE bank IS NOT NULL) b
LEFT JOIN r ON r.bank = b.bank AND r.position = 1
