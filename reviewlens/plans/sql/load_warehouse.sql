WITH seeds AS (
  SELECT bank AS bank_name, arg_min(app_id, source_rank) AS app_name, min(source_rank) AS source_rank
  FROM apps GROUP BY bank
), nb AS (
  SELECT row_number() OVER (ORDER BY source_rank) AS bank_id, bank_name, app_name FROM seeds
)
SELECT row_number() OVER (ORDER BY a.review_id) AS review_id, nb.bank_id,
       substring(a.review, 1, 2000) AS review_text, a.rating, a.date AS review_date, a.sentiment_label,
       CASE WHEN isnan(a.sentiment_score) THEN NULL ELSE a.sentiment_score END AS sentiment_score,
       a.identified_theme, a.source
FROM analysed_reviews a JOIN nb ON nb.bank_name = a.bank
