WITH c AS (
  SELECT strftime(date, '%Y-%m') AS month, bank, identified_theme, count(*) AS review_count
  FROM analysed_reviews
  WHERE date IS NOT NULL AND bank IS NOT NULL AND identified_theme IS NOT NULL
  GROUP BY ALL
)
SELECT month, bank, identified_theme, review_count,
       review_count * 100.0 / sum(review_count) OVER (PARTITION BY month, bank) AS share_pct
FROM c
