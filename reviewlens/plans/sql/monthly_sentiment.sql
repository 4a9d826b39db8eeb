SELECT strftime(date, '%Y-%m') AS month, bank, avg(sentiment_score) AS mean_score
FROM analysed_reviews WHERE date IS NOT NULL AND bank IS NOT NULL GROUP BY ALL
