WITH r AS (
  SELECT *, lag(content) OVER w AS text_before, lag(score) OVER w AS score_before, lag(ingest_seq) OVER w AS seq_before
  FROM store_dump WHERE app_id IN (SELECT app_id FROM apps)
  WINDOW w AS (PARTITION BY app_id, review_uid ORDER BY ingest_seq)
),
v AS (
  SELECT *, sum(CASE WHEN seq_before IS NULL OR text_before IS DISTINCT FROM content OR score_before IS DISTINCT FROM score
                     THEN 1 ELSE 0 END) OVER (PARTITION BY app_id, review_uid ORDER BY ingest_seq) AS version
  FROM r
),
g AS (
  SELECT app_id, review_uid, CAST(version AS INTEGER) AS version, first(content ORDER BY ingest_seq) AS content,
         first(score ORDER BY ingest_seq) AS score, first("at" ORDER BY ingest_seq) AS "at",
         first(fetched_at ORDER BY ingest_seq) AS seen_from, count(*) AS fetch_count
  FROM v GROUP BY app_id, review_uid, version
)
SELECT app_id, review_uid, version, content, score, "at", seen_from,
       lead(seen_from) OVER w AS seen_to, fetch_count, lead(version) OVER w IS NULL AS is_current
FROM g WINDOW w AS (PARTITION BY app_id, review_uid ORDER BY version)
