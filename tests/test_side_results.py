"""The jobs store their checks, counts and reports in the same run as their main table."""

from __future__ import annotations

import os

import pytest

from reviewlens.plans import ingest, refresh
from reviewlens.session import work_root

CHECKS = {"inserted-count", "skipped-reviews", "verify_review_counts", "verify_avg_rating",
          "sentiment_distribution", "verify_nulls"}


def stored(spark, job, tables_dir):
    """The rows a job returns, and the tables it stored by name."""
    root = work_root(spark).removeprefix("file:")
    before = set(os.listdir(root))
    rows = job(spark, tables_dir).count()
    new = set(os.listdir(root)) - before
    return rows, {name.rpartition("-")[0]: os.path.join(root, name) for name in new}


def test_refresh_stores_audit_coverage_keywords_and_checks(spark, small_dir):
    rows, tables = stored(spark, refresh.full_refresh, small_dir)
    assert CHECKS | {"clean", "cleaning-audit", "analysed", "sentiment-coverage", "keywords"} <= set(tables)
    assert spark.read.parquet(tables["inserted-count"]).first()[0] == rows
    counts = spark.read.parquet(tables["verify_review_counts"])
    assert counts.agg({"review_count": "sum"}).first()[0] == rows
    assert spark.read.parquet(tables["keywords"]).count() > 0


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_ingest_stores_records_quarantine_and_counts(spark, folder, request):
    rows, tables = stored(spark, ingest.ingest_dump_records, request.getfixturevalue(folder))
    assert spark.read.parquet(tables["store-records"]).count() == rows
    counts = spark.read.parquet(tables["ingest-counts"]).first().asDict()
    assert sorted(counts.values())[-1] >= rows
    assert spark.read.parquet(tables["quarantine"]).count() in counts.values()
