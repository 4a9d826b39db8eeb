WITH tax AS (SELECT DISTINCT priority, theme, keyword FROM taxonomy WHERE preset = 'script'),
themes AS (SELECT theme, min(priority) AS priority FROM tax GROUP BY theme),
s AS (
  SELECT a.review_id, t.theme, t.priority,
         count(*) FILTER (WHERE contains(lower(a.review), x.keyword)) AS score
  FROM analysed_reviews a CROSS JOIN themes t JOIN tax x ON x.theme = t.theme
  GROUP BY a.review_id, t.theme, t.priority
),
best AS (
  SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY score DESC, priority, theme) AS rn FROM s
)
SELECT review_id, CASE WHEN score = 0 THEN 'General' ELSE theme END AS identified_theme FROM best WHERE rn = 1
