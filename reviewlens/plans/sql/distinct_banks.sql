SELECT bank, min(review_id) AS first_review_id,
       CAST(row_number() OVER (ORDER BY min(review_id), bank) AS INT) AS position
FROM analysed_reviews WHERE bank IS NOT NULL GROUP BY bank
