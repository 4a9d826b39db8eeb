WITH r AS (
  SELECT s.* FROM store_dump s WHERE s.lang = 'en' AND s.app_id IN (SELECT app_id FROM apps)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY app_id, country ORDER BY "at" DESC NULLS LAST, ingest_seq) AS position
  FROM r QUALIFY position <= 500
), fc AS (
  SELECT app_id, count(*) FILTER (WHERE country = 'et') AS np, count(*) FILTER (WHERE country = 'us') AS nf
  FROM store_dump WHERE lang = 'en' GROUP BY app_id
), fb AS (
  SELECT a.app_id, least(coalesce(fc.np, 0), 500) AS primary_rows,
         least(coalesce(fc.np, 0), 500) < 400 AS fallback_used,
         CASE WHEN least(coalesce(fc.np, 0), 500) < 400 THEN least(coalesce(fc.nf, 0), 500) ELSE 0 END AS fallback_rows
  FROM apps a LEFT JOIN fc ON fc.app_id = a.app_id
), sel AS (
  SELECT r.*, a.bank, a.source_rank, CASE WHEN r.country = 'et' THEN 0 ELSE 1 END AS part
  FROM ranked r JOIN apps a ON a.app_id = r.app_id JOIN fb ON fb.app_id = r.app_id
  WHERE r.country = 'et' OR (r.country = 'us' AND fb.fallback_used)
)
SELECT row_number() OVER (ORDER BY source_rank, app_id, part, position) AS collect_order,
       ingest_seq, app_id, country, content, score, timezone('UTC', "at") AS "at", bank, 'Google Play' AS source
FROM sel
