SELECT bank, avg(rating) AS avg_rating,
       CAST(row_number() OVER (ORDER BY avg(rating) DESC, bank) AS INT) AS position
FROM analysed_reviews WHERE bank IS NOT NULL AND rating IS NOT NULL GROUP BY bank
