SELECT review_id,
       CASE WHEN sentiment_score IS NULL OR isnan(sentiment_score) THEN 'neutral'
            WHEN sentiment_score >= 0.05 THEN 'positive'
            WHEN sentiment_score <= -0.05 THEN 'negative' ELSE 'neutral' END AS sentiment_label
FROM reviews
