WITH firsts AS (
  SELECT a.bank, d.* EXCLUDE (app_id) FROM store_dump d JOIN apps a USING (app_id)
  QUALIFY row_number() OVER (PARTITION BY d.app_id, review_uid ORDER BY ingest_seq) = 1
), dated AS (
  SELECT ingest_seq, bank, CAST(date_trunc('week', "at") AS DATE) AS week, score = 1 AS bad, lower(content) AS low
  FROM firsts WHERE "at" IS NOT NULL
), hits AS (
  SELECT ingest_seq, theme, min(priority) AS priority, count(*) AS n
  FROM dated JOIN (SELECT DISTINCT priority, theme, keyword FROM taxonomy WHERE preset = 'script') ON contains(low, keyword)
  WHERE bad GROUP BY ingest_seq, theme
), themed AS (
  SELECT bank, week, coalesce(theme, 'General') AS theme, coalesce(priority, 1000) AS priority
  FROM dated LEFT JOIN (SELECT * FROM hits QUALIFY row_number() OVER (PARTITION BY ingest_seq ORDER BY n DESC, priority) = 1)
  USING (ingest_seq) WHERE bad
), tops AS (
  SELECT bank, week, theme AS top_theme FROM themed GROUP BY bank, week, theme, priority
  QUALIFY row_number() OVER (PARTITION BY bank, week ORDER BY count(*) DESC, priority) = 1
), weeks AS (
  SELECT bank, CAST(unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS DATE) AS week FROM dated GROUP BY bank
), counts AS (
  SELECT bank, week, count(*) FILTER (bad) AS complaint_count FROM weeks LEFT JOIN dated USING (bank, week) GROUP BY bank, week
), usual AS (
  SELECT *, count(*) OVER w AS known, avg(complaint_count) OVER w AS usual_count, stddev_pop(complaint_count) OVER w AS spread
  FROM counts WINDOW w AS (PARTITION BY bank ORDER BY week ROWS BETWEEN 26 PRECEDING AND 1 PRECEDING)
)
SELECT bank, week, complaint_count, usual_count, top_theme FROM usual JOIN tops USING (bank, week)
WHERE known = 26 AND complaint_count >= 5 AND complaint_count > usual_count + 3 * spread + 1e-9
