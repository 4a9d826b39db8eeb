WITH reg AS (
  SELECT s.ingest_seq, s.content, s.score, s."at", a.bank
  FROM store_dump s JOIN apps a ON s.app_id = a.app_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY content, bank ORDER BY ingest_seq) AS rn FROM reg
)
SELECT (SELECT count(*) FROM reg) AS rows_before,
       (SELECT count(*) FROM reg) - count(*) AS duplicates_removed,
       count(*) FILTER (WHERE content IS NULL) AS missing_reviews,
       count(*) FILTER (WHERE score IS NULL) AS missing_ratings,
       count(*) FILTER (WHERE content IS NOT NULL AND score IS NOT NULL) AS rows_after
FROM ranked WHERE rn = 1
