WITH seeds AS (
  SELECT bank AS bank_name, arg_min(app_id, source_rank) AS app_name, min(source_rank) AS source_rank
  FROM apps GROUP BY bank
), missing AS (
  SELECT * FROM seeds WHERE bank_name NOT IN (SELECT bank_name FROM banks WHERE bank_name IS NOT NULL)
)
SELECT bank_id, bank_name, app_name FROM banks
UNION ALL
SELECT (SELECT coalesce(max(bank_id), 0) FROM banks) + row_number() OVER (ORDER BY source_rank) AS bank_id,
       bank_name, app_name
FROM missing
