WITH r AS (
  SELECT d.*, a.bank, row_number() OVER w AS nth, count(*) OVER (PARTITION BY d.app_id, review_uid) AS versions,
         last_value(replied_at) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS reply,
         last_value(score) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_score
  FROM store_dump d JOIN apps a USING (app_id) WINDOW w AS (PARTITION BY d.app_id, review_uid ORDER BY ingest_seq)
), starts AS (
  SELECT bank, reply IS NOT NULL AS answered, last_score - score AS change FROM r
  WHERE versions > 1 AND (CASE WHEN reply IS NULL THEN nth = 1 ELSE "at" <= reply END)
  QUALIFY row_number() OVER (PARTITION BY app_id, review_uid ORDER BY nth DESC) = 1
)
SELECT bank, answered, count(*) AS review_count, count(*) FILTER (change > 0) AS raised_count,
       count(*) FILTER (change < 0) AS lowered_count, avg(change) AS mean_change
FROM starts WHERE change IS NOT NULL GROUP BY bank, answered
