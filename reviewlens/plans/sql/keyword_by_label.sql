WITH lab AS (
  SELECT review_id, review, bank || chr(31) || sentiment_label AS bank FROM analysed_reviews
  WHERE bank IS NOT NULL AND sentiment_label IN ('positive', 'negative')
), stops AS (SELECT coalesce(list(DISTINCT word), []) AS s FROM stop_words WHERE stop_list = 'text'),
letters AS (
  SELECT review_id, bank, regexp_replace(lower(coalesce(review, '')), '[^a-z\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]', '', 'g') AS t
  FROM lab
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
  FROM lab a LEFT JOIN agg ON agg.review_id = a.review_id
), usable AS (
  SELECT bank, review_id, cleaned_review AS text FROM cleaned
  WHERE bank IS NOT NULL AND regexp_matches(cleaned_review, '[^\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')
), docs AS (
  SELECT * FROM usable WHERE bank IN (SELECT bank FROM usable GROUP BY bank HAVING count(*) >= 5)
), kstops AS (SELECT coalesce(list(DISTINCT word), []) AS s FROM stop_words WHERE stop_list = 'keyword'),
kw AS (
  SELECT bank, review_id,
         list_filter(regexp_extract_all(lower(coalesce(text, '')), '[\p{L}\p{N}_]{2,}'),
                     lambda w: NOT list_contains(kstops.s, w)) AS w
  FROM docs, kstops
),
terms AS (
  SELECT bank, review_id,
         unnest(list_concat(w, list_transform(range(1, len(w)), lambda i: w[i] || ' ' || w[i + 1]))) AS term
  FROM kw
),
tf AS (SELECT bank, review_id, term, count(*) AS tf FROM terms GROUP BY ALL),
tot AS (SELECT bank, term, sum(tf) AS total_count FROM tf GROUP BY ALL),
vocab AS (
  SELECT bank, term, total_count,
         row_number() OVER (PARTITION BY bank ORDER BY total_count DESC, term) AS position
  FROM tot QUALIFY position <= 50
),
n AS (SELECT bank, count(*) AS n FROM docs GROUP BY bank),
kept AS (SELECT tf.bank, tf.review_id, tf.term, tf.tf FROM tf JOIN vocab ON vocab.bank = tf.bank AND vocab.term = tf.term),
dfq AS (SELECT bank, term, count(*) AS df FROM kept GROUP BY ALL),
raw AS (
  SELECT k.bank, k.review_id, k.term, k.tf * (ln((1.0 + n.n) / (1.0 + d.df)) + 1.0) AS r
  FROM kept k JOIN dfq d ON d.bank = k.bank AND d.term = k.term JOIN n ON n.bank = k.bank
),
wt AS (SELECT bank, review_id, term, r / sqrt(sum(r * r) OVER (PARTITION BY bank, review_id)) AS weight FROM raw),
sc AS (SELECT bank, term, sum(weight) AS score FROM wt GROUP BY ALL)
SELECT split_part(bank, chr(31), 1) AS bank, split_part(bank, chr(31), 2) AS sentiment_label,
       term AS keyword, score, CAST(position AS INT) AS position FROM (
  SELECT *, row_number() OVER (PARTITION BY bank ORDER BY round(score, 9) DESC, term) AS position FROM sc
) WHERE position <= 10
