SELECT bank, avg(sentiment_score) AS mean_score,
       round_even(avg(sentiment_score) * 10000, 0) / 10000 AS mean_score_4
FROM analysed_reviews WHERE bank IS NOT NULL GROUP BY bank
