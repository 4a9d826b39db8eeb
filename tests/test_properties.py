"""Properties that hold for any input: checked on generated tables and on the given ones."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reviewlens.operators import cleaning, ids, reports, tfidf

TEXTS = st.sampled_from(["good", "Good", " good", "", "N/A", "slow app", "login failed", None, "ok ok"])
ROWS = st.lists(st.tuples(TEXTS, st.one_of(st.none(), st.integers(0, 6)), st.sampled_from(["A", "B", "C"]),
                          st.one_of(st.none(), st.integers(0, 10_000))), min_size=0, max_size=40)
SLOW = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _registered(spark, rows):
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    data = [(i, t, s, None if m is None else base + dt.timedelta(minutes=m), b)
            for i, (t, s, b, m) in enumerate(rows)]
    return spark.createDataFrame(data, "ingest_seq long, content string, score int, at timestamp, bank string")


@SLOW
@given(rows=ROWS)
def test_cleaning_is_idempotent_and_keys_unique(spark, rows):
    clean = cleaning.clean_reviews(_registered(spark, rows)).collect()
    keys = [(r["review"], r["bank"]) for r in clean]
    assert len(keys) == len(set(keys))
    again = spark.createDataFrame(
        [(r["ingest_seq"], r["review"], r["rating"], None, r["bank"]) for r in clean],
        "ingest_seq long, content string, score int, at timestamp, bank string")
    assert sorted(r["ingest_seq"] for r in cleaning.clean_reviews(again).collect()) == \
        sorted(r["ingest_seq"] for r in clean)
    audit = cleaning.cleaning_audit(_registered(spark, rows)).first()
    assert audit["rows_before"] == len(rows) and audit["rows_after"] == len(clean)


@SLOW
@given(keys=st.sets(st.integers(-10**12, 10**12), max_size=60), parts=st.integers(1, 7))
def test_ids_are_dense_in_key_order(spark, keys, parts):
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(parts)
    got = sorted((r["k"], r["rid"]) for r in ids.assign_dense_ids(df, "k", "rid", rows_per_bucket=7).collect())
    assert [rid for _, rid in got] == list(range(1, len(keys) + 1))


def test_shares_sum_to_100_and_results_ignore_partitioning(spark, small_dir):
    df = spark.read.parquet(f"{small_dir}/analysed_reviews.parquet")
    sums = reports.label_share_by_bank(df).groupBy("bank").agg(F.sum("share_pct").alias("s")).collect()
    assert all(r["s"] == pytest.approx(100.0) for r in sums)
    a = sorted(map(tuple, reports.bank_summary(df).collect()))
    b = sorted(map(tuple, reports.bank_summary(df.repartition(13, "review_id")).collect()))
    assert a == b
    counts = reports.zero_filled_counts(df, "bank", "identified_theme").groupBy("bank").agg(
        F.sum("review_count").alias("n"))
    per_bank = {r["bank"]: r["review_count"] for r in reports.bank_counts(df.where(
        F.col("identified_theme").isNotNull())).collect()}
    assert {r["bank"]: r["n"] for r in counts.collect()} == per_bank


@SLOW
@given(texts=st.lists(st.sampled_from(["slow transfer", "login error", "the app", "", "fast fast login",
                                       "transfer money now", "x"]), min_size=5, max_size=25))
def test_tfidf_rows_have_unit_norm(spark, texts):
    docs = spark.createDataFrame([("b", i, t) for i, t in enumerate(texts)], "bank string, review_id long, text string")
    w = tfidf.tfidf_weights(docs, ["the"])
    for r in w.groupBy("review_id").agg(F.sum(F.col("weight") ** 2).alias("n")).collect():
        assert r["n"] == pytest.approx(1.0)


def test_clustered_keys_spread_over_buckets(spark):
    dense = spark.range(0, 3000).select(F.col("id").alias("k"))
    wide = spark.range(0, 6000).select((F.col("id") * 1_000_003 + 10**9).alias("k"))
    df = dense.union(wide)
    sizes = [r["n"] for r in ids._bucketed(df, "k", 0, 6000 * 1_000_003 + 10**9, 9000, 500)
             .groupBy("_bucket").agg(F.count("*").alias("n")).collect()]
    assert max(sizes) <= 3 * 500
    got = sorted((r["k"], r["rid"]) for r in ids.assign_dense_ids(df, "k", "rid", rows_per_bucket=500).collect())
    assert [rid for _, rid in got] == list(range(1, 9001))
