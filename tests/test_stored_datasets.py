"""Stored tables change together or not at all, and each run leaves one current dataset."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reviewlens.plans import analysis, cleaning, warehouse
from reviewlens.plans.common import current_datasets, load
from reviewlens.sources import csv_io
from reviewlens.sources.datasets import VERSIONS, Datasets
from reviewlens.sources.warehouse import Warehouse


def failing(rows, column):
    """The same rows, but the task that works out ``column`` fails."""
    return rows.withColumn(column, F.coalesce(F.raise_error(F.lit("made to fail")).cast("string"), column))


def test_a_failed_rebuild_keeps_both_tables(spark, small_dir, tmp_path):
    apps, analysed = load(spark, small_dir, "apps"), load(spark, small_dir, "analysed_reviews")
    store = Warehouse(spark, str(tmp_path))
    loaded = warehouse.rebuild(store, apps, analysed.limit(50))
    before = {name: store.read(name).orderBy(name[:-1] + "_id").collect()
              for name in ("banks", "reviews")}
    assert loaded.inserted == len(before["reviews"]) > 0
    with pytest.raises(Exception, match="made to fail"):
        warehouse.rebuild(store, apps.limit(3), failing(analysed, "source"))
    with pytest.raises(Exception, match="made to fail"):
        warehouse.append_reviews(store, failing(analysed, "source"))
    assert {name: store.read(name).orderBy(name[:-1] + "_id").collect() for name in before} == before


def test_an_empty_load_counts_nothing(spark, small_dir, tmp_path):
    store = Warehouse(spark, str(tmp_path))
    result = warehouse.rebuild(store, load(spark, small_dir, "apps"), load(spark, small_dir, "analysed_reviews").limit(0))
    assert (result.inserted, result.reviews.count()) == (0, 0)


def test_versions_replace_and_extend(spark, tmp_path):
    store, rows = Datasets(spark, str(tmp_path)), spark.range(3)
    with pytest.raises(FileNotFoundError):
        store.read("a")
    store.publish({"a": store.write("a", rows), "b": store.write("b", rows)})
    old = store.read("a")
    store.publish({"a": store.write("a", rows.limit(1))}, {"b": store.write("b", rows)})
    assert (store.read("a").count(), store.read("b").count(), old.count()) == (1, 6, 3)
    # A version file that its writer did not finish.
    (tmp_path / VERSIONS / "000000003.json").write_text('{"a": [')
    assert store.read("a").count() == 1
    store.publish(appended={"a": store.write("a", rows)})
    assert (store.read("a").count(), store.read("b").count()) == (4, 6)


def test_a_second_run_leaves_one_current_dataset(spark, small_dir):
    store = current_datasets(spark)
    first = analysis.analyse_reviews(spark, small_dir)
    second = analysis.analyse_reviews(spark, small_dir)
    for name, rows in (("analysed", second), ("clean", cleaning.clean_reviews(spark, small_dir))):
        assert len(store.folders(name)) == 1
        assert store.read(name).count() == rows.count() > 0
    assert first.count() == second.count()
    assert store.read("cleaning-audit").collect() == cleaning.cleaning_audit(spark, small_dir).collect()


def test_cleaning_reads_the_dump_once(spark, small_dir):
    from pyspark.sql import Observation
    from reviewlens.operators import cleaning as steps
    plan = steps.clean_reviews(cleaning.registered(spark, small_dir), audit=Observation())
    assert plan._jdf.queryExecution().executedPlan().toString().count("store_dump.parquet") == 1


def test_csv_datasets_replace_each_other(spark, small_dir, tmp_path):
    clean = cleaning.clean_reviews(spark, small_dir).drop("ingest_seq")
    path = str(tmp_path / "csv")
    csv_io.write_clean_csv(clean.limit(5), path)
    csv_io.write_clean_csv(clean, path)
    with pytest.raises(Exception, match="made to fail"):
        csv_io.write_clean_csv(failing(clean, "source"), path)
    assert csv_io.read_dataset(spark, path).count() == clean.count()
