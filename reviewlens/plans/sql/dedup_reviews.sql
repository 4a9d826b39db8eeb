WITH reg AS (
  SELECT s.ingest_seq, s.content, s.score, s."at", a.bank
  FROM store_dump s JOIN apps a ON s.app_id = a.app_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY content, bank ORDER BY ingest_seq) AS rn FROM reg
)
SELECT ingest_seq, content, score, timezone('UTC', "at") AS "at", bank FROM ranked WHERE rn = 1
