SELECT rating, avg(sentiment_score) AS mean_score,
       round_even(avg(sentiment_score) * 10000, 0) / 10000 AS mean_score_4, count(*) AS review_count
FROM analysed_reviews WHERE rating IS NOT NULL GROUP BY rating
