SELECT strftime(date, '%Y-%m') AS month, bank, avg(rating) AS mean_rating, count(*) AS review_count
FROM analysed_reviews WHERE date IS NOT NULL AND bank IS NOT NULL GROUP BY ALL
