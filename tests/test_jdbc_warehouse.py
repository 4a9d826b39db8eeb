"""The warehouse jobs against an in-process, in-memory Derby database (no server)."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from reviewlens.plans.warehouse import append_reviews, rebuild
from reviewlens.sources.jdbc_warehouse import JdbcWarehouse

DRIVER = "org.apache.derby.iapi.jdbc.AutoloadedDriver"


@pytest.fixture()
def store(spark):
    url = f"jdbc:derby:memory:wh{uuid.uuid4().hex[:8]};create=true"
    return JdbcWarehouse(spark, url, {"driver": DRIVER}, num_partitions=3)


def test_rebuild_append_and_checks(spark, small_dir, store):
    apps = spark.read.parquet(f"{small_dir}/apps.parquet")
    analysed = spark.read.parquet(f"{small_dir}/analysed_reviews.parquet")
    result = rebuild(store, apps, analysed)
    banks = store.read("banks").collect()
    assert len(banks) == apps.select("bank").distinct().count()
    expected = analysed.join(apps.select(F.col("bank")).distinct(), "bank", "left_semi").count()
    assert result.inserted == expected
    ids = sorted(r["review_id"] for r in store.read("reviews").select("review_id").collect())
    assert ids == list(range(1, expected + 1))
    counts = {r["bank_name"]: r["review_count"] for r in result.checks["verify_review_counts"].collect()}
    assert sum(counts.values()) == expected
    again = append_reviews(store, analysed)
    assert again.inserted == expected
    assert store.read("reviews").agg(F.max("review_id")).first()[0] == 2 * expected


def test_declared_lengths_are_enforced(spark, store):
    store.recreate("banks")
    too_long = spark.createDataFrame([(1, "x" * 256, None)], "bank_id long, bank_name string, app_name string")
    with pytest.raises(Exception):
        store.append("banks", too_long)
