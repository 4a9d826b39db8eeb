SELECT count(sentiment_label) AS labelled, count(*) AS total,
       CASE WHEN count(*) = 0 THEN NULL ELSE count(sentiment_label) * 100.0 / count(*) END AS coverage_pct
FROM reviews
