"""Shared helpers for the end-to-end jobs: table loading and hand-offs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from reviewlens.session import fresh_dir, work_root
from reviewlens.sources.datasets import Datasets
from reviewlens.sources.tables import read_store_records, read_table, table_path


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of ``tables_dir``; store records use their declared schema."""
    if name == "store_dump":
        return read_store_records(spark, table_path(tables_dir, name))
    return read_table(spark, tables_dir, name)


def current_datasets(spark: SparkSession) -> Datasets:
    """The datasets of the work folder that each run of a stage replaces, such as ``clean`` and ``analysed``."""
    return Datasets(spark, work_root(spark))


def materialize(spark: SparkSession, df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet in the shared work folder and read it back.

    This is the stage hand-off: it cuts the lineage, so later stages (and
    retries after a lost executor) start from stored files rather than
    recomputing the upstream shuffles.
    """
    target = path or fresh_dir(spark, name)
    df.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def bucketed_table(spark: SparkSession, df: DataFrame, key: str, buckets: int, name: str) -> tuple[str, DataFrame]:
    """Store ``df`` as a table bucketed by ``key`` in the shared work folder.

    Rows are hash-partitioned by ``key`` first, so each task writes one bucket
    file. Later joins and aggregations on ``key`` read the buckets in place
    instead of shuffling. Returns the table name (an external table: dropping
    it removes only the catalog entry) and the table.
    """
    table = f"{name}_{uuid.uuid4().hex[:12]}"
    (df.repartition(buckets, key).write.bucketBy(buckets, key)
     .option("path", fresh_dir(spark, name)).saveAsTable(table))
    return table, spark.table(table)
