WITH fc AS (
  SELECT app_id, count(*) FILTER (WHERE country = 'et') AS np, count(*) FILTER (WHERE country = 'us') AS nf
  FROM store_dump WHERE lang = 'en' GROUP BY app_id
), fb AS (
  SELECT a.app_id, least(coalesce(fc.np, 0), 500) AS primary_rows,
         least(coalesce(fc.np, 0), 500) < 400 AS fallback_used,
         CASE WHEN least(coalesce(fc.np, 0), 500) < 400 THEN least(coalesce(fc.nf, 0), 500) ELSE 0 END AS fallback_rows
  FROM apps a LEFT JOIN fc ON fc.app_id = a.app_id
)
SELECT app_id, primary_rows, fallback_used, fallback_rows FROM fb
