WITH base AS (
  SELECT bank, sentiment_label FROM analysed_reviews WHERE bank IS NOT NULL AND sentiment_label IS NOT NULL
), b AS (SELECT DISTINCT bank FROM base), t AS (SELECT DISTINCT sentiment_label FROM base),
c AS (SELECT bank, sentiment_label, count(*) AS n FROM base GROUP BY bank, sentiment_label),
grid AS (
  SELECT b.bank, t.sentiment_label, coalesce(c.n, 0) AS review_count
  FROM b CROSS JOIN t LEFT JOIN c ON c.bank = b.bank AND c.sentiment_label = t.sentiment_label
)
SELECT bank, sentiment_label, review_count FROM grid
