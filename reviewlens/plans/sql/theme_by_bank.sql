WITH base AS (
  SELECT bank, identified_theme FROM analysed_reviews WHERE bank IS NOT NULL AND identified_theme IS NOT NULL
), b AS (SELECT DISTINCT bank FROM base), t AS (SELECT DISTINCT identified_theme FROM base),
c AS (SELECT bank, identified_theme, count(*) AS n FROM base GROUP BY bank, identified_theme),
grid AS (
  SELECT b.bank, t.identified_theme, coalesce(c.n, 0) AS review_count
  FROM b CROSS JOIN t LEFT JOIN c ON c.bank = b.bank AND c.identified_theme = t.identified_theme
)
SELECT bank, identified_theme, review_count FROM grid
