SELECT sum(CASE WHEN review_text IS NULL THEN 1 ELSE 0 END) AS null_reviews,
       sum(CASE WHEN rating IS NULL THEN 1 ELSE 0 END) AS null_ratings,
       sum(CASE WHEN sentiment_label IS NULL THEN 1 ELSE 0 END) AS null_sentiment
FROM reviews
