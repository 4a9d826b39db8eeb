SELECT sentiment_label, count(*) AS count FROM reviews
GROUP BY sentiment_label ORDER BY count DESC
