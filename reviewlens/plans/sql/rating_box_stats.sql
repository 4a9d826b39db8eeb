WITH r AS (SELECT bank, rating FROM analysed_reviews WHERE bank IS NOT NULL AND rating IS NOT NULL),
q AS (
  SELECT bank, count(*) AS n, quantile_cont(rating, 0.25) AS q1, quantile_cont(rating, 0.5) AS median,
         quantile_cont(rating, 0.75) AS q3
  FROM r GROUP BY bank
),
w AS (
  SELECT q.bank, q.n, q.q1, q.median, q.q3,
         min(r.rating) FILTER (WHERE r.rating >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lo_in,
         max(r.rating) FILTER (WHERE r.rating <= q.q3 + 1.5 * (q.q3 - q.q1)) AS hi_in
  FROM q JOIN r ON r.bank = q.bank GROUP BY ALL
),
w2 AS (
  SELECT bank, n, q1, median, q3,
         CASE WHEN lo_in IS NULL OR lo_in > q1 THEN q1 ELSE CAST(lo_in AS DOUBLE) END AS lower_whisker,
         CASE WHEN hi_in IS NULL OR hi_in < q3 THEN q3 ELSE CAST(hi_in AS DOUBLE) END AS upper_whisker
  FROM w
)
SELECT w2.bank, w2.n, w2.q1, w2.median, w2.q3, w2.lower_whisker, w2.upper_whisker,
       count(*) FILTER (WHERE r.rating < w2.lower_whisker OR r.rating > w2.upper_whisker) AS outlier_count,
       coalesce(list_sort(list_distinct(list(r.rating) FILTER (WHERE r.rating < w2.lower_whisker
                                                               OR r.rating > w2.upper_whisker))), [])
         AS outlier_values
FROM w2 JOIN r ON r.bank = w2.bank GROUP BY ALL
