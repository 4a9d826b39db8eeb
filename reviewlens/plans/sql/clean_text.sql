WITH stops AS (SELECT coalesce(list(DISTINCT word), []) AS s FROM stop_words WHERE stop_list = 'text'),
letters AS (
  SELECT review_id, bank, regexp_replace(lower(coalesce(review, '')), '[^a-z\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]', '', 'g') AS t
  FROM analysed_reviews
),
words AS (
  SELECT review_id, bank, list_filter(regexp_split_to_array(t, '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'), lambda w: length(w) > 0) AS w
  FROM letters
),
fused AS (
  SELECT review_id, bank, flatten(list_transform(w, lambda x: CASE
           WHEN x IN ('cannot', 'gimme', 'gonna', 'gotta', 'lemme', 'wanna')
           THEN [substring(x, 1, 3), substring(x, 4)] ELSE [x] END)) AS f
  FROM words
),
tok AS (
  SELECT review_id, bank, list_filter(f, lambda x: length(x) >= 3 AND NOT list_contains(stops.s, x)) AS tokens
  FROM fused, stops
), u AS (
  SELECT review_id, bank, unnest(tokens) AS token, unnest(generate_series(1, len(tokens))) AS position FROM tok
), lem AS (
  SELECT u.review_id, u.bank, CAST(u.position AS INT) AS position, u.token,
         coalesce(l.lemma, u.token) AS lemma
  FROM u LEFT JOIN lemmas l ON l.form = u.token
), agg AS (
  SELECT review_id, string_agg(lemma, ' ' ORDER BY position) AS c FROM lem GROUP BY review_id
), cleaned AS (
  SELECT a.review_id, a.bank, coalesce(agg.c, '') AS cleaned_review
  FROM analysed_reviews a LEFT JOIN agg ON agg.review_id = a.review_id
)
SELECT review_id, cleaned_review FROM cleaned
