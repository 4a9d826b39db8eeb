SELECT DISTINCT * FROM (
  SELECT 'reviews' AS table_name, review_id AS row_key, 'rating_range' AS rule FROM reviews
  WHERE rating IS NOT NULL AND (rating < 1 OR rating > 5)
  UNION ALL
  SELECT 'reviews', review_id, 'duplicate_key' FROM reviews WHERE review_id IS NOT NULL
  GROUP BY review_id HAVING count(*) > 1
  UNION ALL
  SELECT 'reviews', review_id, 'too_long' FROM reviews
  WHERE length(sentiment_label) > 50 OR length(identified_theme) > 100 OR length(source) > 100
  UNION ALL
  SELECT 'banks', bank_id, 'duplicate_key' FROM banks WHERE bank_id IS NOT NULL GROUP BY bank_id HAVING count(*) > 1
  UNION ALL
  SELECT 'banks', bank_id, 'name_missing' FROM banks WHERE bank_name IS NULL
  UNION ALL
  SELECT 'banks', bank_id, 'duplicate_name' FROM banks
  WHERE bank_name IN (SELECT bank_name FROM banks WHERE bank_name IS NOT NULL GROUP BY bank_name HAVING count(*) > 1)
  UNION ALL
  SELECT 'banks', bank_id, 'too_long' FROM banks WHERE length(bank_name) > 255 OR length(app_name) > 255
)
