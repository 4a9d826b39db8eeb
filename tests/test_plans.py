"""Plan checks: the batch jobs stay in JVM expressions and never build all pairs."""

from __future__ import annotations

import pytest

from reviewlens.operators import sentiment
from reviewlens.plans import cleaning, collection


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [cleaning.clean_reviews, cleaning.cleaning_audit, collection.collect_reviews,
                                 
                                 ])
def test_no_python_and_no_pairs(spark, small_dir, job):
    plan = plan_text(job(spark, small_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{job.__name__} plan has {bad}"


def test_sentiment_plan_is_relational(spark, small_dir):
    df = spark.read.parquet(f"{small_dir}/analysed_reviews.parquet").select("review_id", "review")
    scored = sentiment.add_sentiment(df, spark.read.parquet(f"{small_dir}/lexicon.parquet"),
                                     spark.read.parquet(f"{small_dir}/modifiers.parquet"))
    plan = plan_text(scored)
    assert "BroadcastHashJoin" in plan
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_newest_per_app_limits_before_the_shuffle(spark, small_dir):
    plan = plan_text(collection.newest_per_app(spark, small_dir))
    assert "WindowGroupLimit" in plan


def test_scans_are_pruned(spark, small_dir):
    plan = plan_text(cleaning.assign_ids(spark, small_dir))
    assert "ReadSchema: struct<ingest_seq:bigint>" in plan
