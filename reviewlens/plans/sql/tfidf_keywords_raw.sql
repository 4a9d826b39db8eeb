WITH docs AS (SELECT bank, review_id, review AS text FROM analysed_reviews WHERE bank IS NOT NULL), kstops AS (SELECT coalesce(list(DISTINCT word), []) AS s FROM stop_words WHERE stop_list = 'keyword'),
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
SELECT bank, term AS keyword, score, CAST(position AS INT) AS position FROM (
  SELECT *, row_number() OVER (PARTITION BY bank ORDER BY round(score, 9) DESC, term) AS position FROM sc
) WHERE position <= 10
