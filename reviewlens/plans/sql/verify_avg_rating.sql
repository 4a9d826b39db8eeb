WITH s AS (
  SELECT b.bank_id, b.bank_name, sum(r.rating) AS s, count(r.rating) AS c
  FROM banks b LEFT JOIN reviews r ON b.bank_id = r.bank_id GROUP BY b.bank_id, b.bank_name
)
SELECT bank_name,
       CASE WHEN c > 0 THEN CAST(CAST((200 * s + c) // (2 * c) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(38, 2)) END
         AS avg_rating
FROM s ORDER BY avg_rating DESC NULLS FIRST
