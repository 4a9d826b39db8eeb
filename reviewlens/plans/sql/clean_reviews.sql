WITH reg AS (
  SELECT s.ingest_seq, s.content, s.score, s."at", a.bank
  FROM store_dump s JOIN apps a ON s.app_id = a.app_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY content, bank ORDER BY ingest_seq) AS rn FROM reg
), clean AS (
  SELECT ingest_seq, content AS review, score AS rating, CAST(timezone('UTC', "at") AS DATE) AS date,
         bank, 'Google Play' AS source
  FROM ranked WHERE rn = 1 AND content IS NOT NULL AND score IS NOT NULL
)
SELECT * FROM clean
