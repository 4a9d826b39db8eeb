WITH r AS (
  SELECT s.* FROM store_dump s WHERE s.lang = 'en' AND s.app_id IN (SELECT app_id FROM apps)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY app_id, country ORDER BY "at" DESC NULLS LAST, ingest_seq) AS position
  FROM r QUALIFY position <= 500
)
SELECT app_id, country, ingest_seq, timezone('UTC', "at") AS "at", CAST(position AS INT) AS position FROM ranked
