WITH d AS (
  SELECT DISTINCT ON (file_name, line_no) file_name, line_no, fetched_at,
         regexp_replace(payload, '^\x{FEFF}', '') AS p
  FROM dump_records
), v AS (
  SELECT *, coalesce(json_valid(p), false) AS valid FROM d
), o AS (
  SELECT *, CASE WHEN valid THEN json_type(p) = 'OBJECT' ELSE false END AS obj FROM v
), t AS (
  SELECT *,
         CASE WHEN obj THEN json_type(p, '$.score') END AS t_score,
         CASE WHEN obj THEN json_type(p, '$.at') END AS t_at,
         CASE WHEN obj THEN json_type(p, '$.repliedAt') END AS t_repliedAt
  FROM o
), ok AS (
  SELECT * FROM t
  WHERE obj
    AND (t_score IS NULL OR t_score = 'NULL'
         OR (t_score IN ('BIGINT', 'UBIGINT') AND try_cast(p->>'$.score' AS INTEGER) IS NOT NULL))
    AND (t_at IS NULL OR t_at = 'NULL' OR (t_at = 'VARCHAR' AND regexp_full_match(p->>'$.at', '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') AND try_strptime(p->>'$.at', '%Y-%m-%dT%H:%M:%S') IS NOT NULL))
    AND (t_repliedAt IS NULL OR t_repliedAt = 'NULL' OR (t_repliedAt = 'VARCHAR' AND regexp_full_match(p->>'$.repliedAt', '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') AND try_strptime(p->>'$.repliedAt', '%Y-%m-%dT%H:%M:%S') IS NOT NULL))
)
SELECT file_name, line_no, timezone('UTC', fetched_at) AS fetched_at, p->>'$.reviewId' AS review_uid, p->>'$.userName' AS user_name,
       p->>'$.content' AS content, CAST(p->>'$.score' AS INTEGER) AS score,
       try_cast(p->>'$.thumbsUpCount' AS INTEGER) AS thumbs_up, p->>'$.reviewCreatedVersion' AS app_version,
       try_strptime(p->>'$.at', '%Y-%m-%dT%H:%M:%S') AS "at", p->>'$.replyContent' AS reply_content,
       try_strptime(p->>'$.repliedAt', '%Y-%m-%dT%H:%M:%S') AS replied_at, p->>'$.appId' AS app_id,
       p->>'$.lang' AS lang, p->>'$.country' AS country
FROM ok
