WITH banks AS (SELECT DISTINCT bank FROM analysed_reviews WHERE bank IS NOT NULL),
labels AS (
  SELECT DISTINCT sentiment_label,
         CASE sentiment_label WHEN 'positive' THEN 0 WHEN 'neutral' THEN 1 ELSE 2 END AS k
  FROM analysed_reviews
  WHERE bank IS NOT NULL AND sentiment_label IN ('positive', 'neutral', 'negative')
),
c AS (SELECT bank, sentiment_label, count(*) AS n FROM analysed_reviews
      WHERE bank IS NOT NULL GROUP BY bank, sentiment_label),
grid AS (
  SELECT b.bank, l.sentiment_label, l.k, coalesce(c.n, 0) AS review_count
  FROM banks b CROSS JOIN labels l LEFT JOIN c ON c.bank = b.bank AND c.sentiment_label = l.sentiment_label
),
shares AS (
  SELECT *, review_count * 100.0 / NULLIF(sum(review_count) OVER (PARTITION BY bank), 0) AS share_pct FROM grid
)
SELECT bank, sentiment_label, review_count, share_pct,
       coalesce(sum(review_count) OVER (PARTITION BY bank ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
         AS offset_count,
       coalesce(sum(share_pct) OVER (PARTITION BY bank ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
         AS offset_pct
FROM shares
