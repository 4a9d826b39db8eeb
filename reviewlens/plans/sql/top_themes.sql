WITH c AS (
  SELECT bank, identified_theme, count(*) AS review_count FROM analysed_reviews
  WHERE bank IS NOT NULL AND identified_theme IS NOT NULL GROUP BY bank, identified_theme
), r AS (
  SELECT *, row_number() OVER (PARTITION BY bank ORDER BY review_count DESC, identified_theme) AS position FROM c
)
SELECT bank, CAST(position AS INT) AS position, identified_theme, review_count FROM r WHERE position <= 3
