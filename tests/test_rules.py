"""Hand-computed cases for the cleaning, theme, sentiment, TF-IDF and report rules."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from reviewlens.operators import cleaning, ids, reports, sentiment, tfidf
from reviewlens.operators import warehouse as wh

UTC = dt.timezone.utc


def ts(*args):
    return dt.datetime(*args, tzinfo=UTC)


@pytest.fixture(scope="module")
def registered(spark):
    rows = [
        (1, "good", 5, ts(2024, 3, 5, 23, 59), "A"),
        (2, "good", 1, ts(2024, 3, 4), "A"),
        (3, "good", 4, ts(2024, 3, 4), "B"),
        (4, "Good", 4, None, "A"),
        (5, "slow", None, ts(2024, 2, 1), "A"),
        (6, "slow", 2, ts(2024, 1, 31), "A"),
        (7, None, 3, ts(2024, 1, 1), "A"),
        (8, None, 3, ts(2024, 1, 1), "A"),
    ]
    return spark.createDataFrame(rows, "ingest_seq long, content string, score int, at timestamp, bank string")


def test_keep_first_dedup_runs_before_the_null_filter(registered):
    out = {r["ingest_seq"]: r for r in cleaning.clean_reviews(registered).collect()}
    assert sorted(out) == [1, 3, 4]
    assert out[1]["date"] == dt.date(2024, 3, 5)
    assert out[4]["date"] is None
    assert out[1]["source"] == "Google Play"


def test_cleaning_audit_counts(registered):
    r = cleaning.cleaning_audit(registered).first().asDict()
    assert r == {"rows_before": 8, "duplicates_removed": 3, "missing_reviews": 1, "missing_ratings": 1,
                 "rows_after": 3}


def test_missing_cells(registered):
    r = cleaning.missing_cells(cleaning.clean_reviews(registered)).first()
    assert r["null_cells"] == 1
    assert math.isclose(r["null_pct"], 100 / 15)


def test_missing_cells_of_an_empty_table_is_null(spark):
    empty = spark.createDataFrame([], "review string, rating int, date date, bank string, source string")
    r = cleaning.missing_cells(empty).first()
    assert r["null_cells"] == 0 and r["null_pct"] is None


def test_dense_ids_ignore_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 + 3).alias("seq"))
    want = list(range(1, 5001))
    for parts in (1, 3, 17):
        got = ids.assign_dense_ids(df.repartition(parts), "seq", "rid", rows_per_bucket=400)
        rows = sorted((r["seq"], r["rid"]) for r in got.collect())
        assert [r for _, r in rows] == want
        assert [s for s, _ in rows] == sorted(s for s, _ in rows)


THEME_CASES = [
    ("design", "Account Access Issues", "Account Access Issues"),
    ("So happy", "UI and Design", "General"),
    ("quick", "UI and Design", "UI and Design"),
    ("slow slow slow login", "Account Access Issues", "Account Access Issues"),
    ("Transfer FAILED after login", "Transaction Performance", "Transaction Performance"),
    ("fix this problem", "Customer Support", "General"),
    ("please add fingerprint", "Feature Requests", "Feature Requests"),
    ("ok", "General", "General"),
    (None, "General", "General"),
]


SENTIMENT_CASES = [
    ("good", 0.4588, "positive"), ("very good", 0.5095, "positive"), ("not good", -0.3570, "negative"),
    ("good!!", 0.5550, "positive"), ("GOOD app", 0.5766, "positive"), ("good but bad", -0.4588, "negative"),
    ("monday!!", 0.0, "neutral"), (None, 0.0, "neutral"),
]


def test_label_thresholds(spark):
    df = spark.createDataFrame([(0.05,), (-0.05,), (0.0499,), (-0.0499,), (None,), (float("nan"),)], "s double")
    got = [r[0] for r in df.select(sentiment.label_column(F.col("s"))).collect()]
    assert got == ["positive", "negative", "neutral", "neutral", "neutral", "neutral"]


def test_tfidf_worked_example(spark):
    texts = ["slow transfer", "slow slow login", "fast transfer", "login error", "the"]
    docs = spark.createDataFrame([("b", i, t) for i, t in enumerate(texts)], "bank string, review_id long, text string")
    weights = tfidf.tfidf_weights(docs, ["the"])
    got = {r["keyword"]: r["score"] for r in tfidf.top_keywords(weights, top_n=20).collect()}
    want = {"slow": 1.235693, "transfer": 1.027296, "login": 0.847484, "slow transfer": 0.659118,
            "error": 0.614189, "fast": 0.614189, "fast transfer": 0.614189, "login error": 0.614189,
            "slow login": 0.436246, "slow slow": 0.436246}
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-6)
    norms = weights.groupBy("review_id").agg(F.sum(F.col("weight") ** 2).alias("n")).collect()
    assert all(r["n"] == pytest.approx(1.0) for r in norms)
    three = {r["keyword"]: r["score"] for r in tfidf.top_keywords(tfidf.tfidf_weights(docs, ["the"], max_features=3)).collect()}
    assert three == pytest.approx({"slow": 1.601534, "transfer": 1.707107, "login": 1.447214}, abs=1e-6)


def test_keyword_documents_need_five(spark):
    texts = ["slow transfer", "slow slow login", "fast transfer", "login error"]
    docs = spark.createDataFrame([("b", i, t) for i, t in enumerate(texts)], "bank string, review_id long, text string")
    assert tfidf.usable_documents(docs).count() == 0


def test_box_stats(spark):
    df = spark.createDataFrame([("A", r) for r in (1, 3, 4, 4, 5, 5, 5, 5)], "bank string, rating int")
    r = reports.rating_box_stats(df).first()
    assert (r["q1"], r["median"], r["q3"]) == (3.75, 4.5, 5.0)
    assert (r["lower_whisker"], r["upper_whisker"]) == (3.0, 5.0)
    assert r["outlier_count"] == 1 and r["outlier_values"] == [1]


def test_rounding_rules(spark):
    ratings = [3, 3, 3, 3, 3, 3, 3, 4]
    analysed = spark.createDataFrame(
        [(i, "t", r, "A", "positive", 0.0, "General") for i, r in enumerate(ratings)],
        "review_id long, review string, rating int, bank string, sentiment_label string, "
        "sentiment_score double, identified_theme string")
    assert reports.bank_summary(analysed).first()["avg_rating"] == 3.12
    banks = spark.createDataFrame([(1, "A", None), (2, "Empty", None)], "bank_id long, bank_name string, app_name string")
    reviews = analysed.select(F.col("review_id"), F.lit(1).cast("long").alias("bank_id"), "rating")
    got = {r["bank_name"]: r["avg_rating"] for r in wh.verify_avg_rating(banks, reviews).collect()}
    assert float(got["A"]) == 3.13 and got["Empty"] is None
    first = wh.verify_avg_rating(banks, reviews).first()
    assert first["bank_name"] == "Empty"
    counts = {r["bank_name"]: r["review_count"] for r in wh.verify_review_counts(banks, reviews).collect()}
    assert counts == {"A": 8, "Empty": 0}


def test_upsert_is_idempotent(spark):
    apps = spark.createDataFrame([("a1", "A", 1), ("a2", "A", 2), ("b1", "B", 3)],
                                 "app_id string, bank string, source_rank int")
    banks = spark.createDataFrame([(5, "B", "old")], "bank_id long, bank_name string, app_name string")
    first = wh.banks_to_insert(banks, apps).collect()
    assert [(r["bank_id"], r["bank_name"], r["app_name"]) for r in first] == [(6, "A", "a1")]
    both = banks.unionByName(wh.banks_to_insert(banks, apps))
    assert wh.banks_to_insert(both, apps).count() == 0


def test_reply_rate(spark):
    base = ts(2024, 1, 1)
    rows = [("A", base, "thanks", base + dt.timedelta(hours=h)) for h in (1, 2, 3, 10, 20)]
    rows += [("A", base, None, None), ("B", None, "hi", base), ("B", base, None, None)]
    df = spark.createDataFrame(rows, "bank string, at timestamp, reply_content string, replied_at timestamp")
    got = {r["bank"]: r for r in reports.reply_rate(df).collect()}
    assert (got["A"]["reviews"], got["A"]["replied"]) == (6, 5)
    assert got["A"]["reply_pct"] == pytest.approx(500 / 6)
    assert got["A"]["median_reply_hours"] == pytest.approx(3.0)
    assert got["B"]["replied"] == 1 and got["B"]["median_reply_hours"] is None


def test_clean_stage_writes_and_audits(spark, small_dir):
    from reviewlens.plans import cleaning as cleaning_plans
    from reviewlens.plans.common import load
    from reviewlens.session import fresh_dir
    out = fresh_dir(spark, "clean-stage")
    dump, apps = load(spark, small_dir, "store_dump"), load(spark, small_dir, "apps")
    n = cleaning_plans.clean_reviews(spark, small_dir).count()
    first = cleaning_plans.run_clean_stage(spark, dump, apps, out)
    assert first.clean.count() == n
    second = cleaning_plans.run_clean_stage(spark, dump, apps, out)
    assert second.clean.count() == n
    assert second.audit.first()["rows_after"] == n


def test_dump_line_acceptance(spark):
    from reviewlens.sources import dump_json
    # Made-up dump lines for the test: bad quoting, non-numeric and leading-zero
    # scores, a byte-order mark, an impossible date, epoch-millisecond times,
    # a score sent as a string, a truncated line and non-object lines.
    lines = [
        "{'reviewId':'a'}", '{"reviewId":"b","score":NaN}', '{"reviewId":"c","score":05}',
        '\ufeff{"reviewId":"d","score":4,"at":"2024-01-02T03:04:05","criteria":[1]}',
        '{"reviewId":"e","at":"2024-02-30T00:00:00"}', '{"reviewId":"f","at":1704164645000}',
        '{"reviewId":"g","score":"5"}', '{"reviewId":"h","sco', "null", "[]", "", "<html>error</html>",
        '{"reviewId":"i","content":"caf\\u00e9 \\"ok\\"","score":null,"repliedAt":null}',
    ]
    df = spark.createDataFrame([("f", i, None, x) for i, x in enumerate(lines)],
                               "file_name string, line_no long, fetched_at timestamp, payload string")
    got = {r["review_uid"]: r for r in dump_json.accepted_records(dump_json.parse_lines(df)).collect()}
    assert set(got) == {"d", "i"}
    assert got["d"]["score"] == 4 and got["d"]["at"] == dt.datetime(2024, 1, 2, 3, 4, 5)
    assert got["i"]["content"] == 'café "ok"' and got["i"]["score"] is None
    assert dump_json.quarantined_lines(dump_json.parse_lines(df)).count() == len(lines) - 2
