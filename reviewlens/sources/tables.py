"""Named Parquet tables in a folder.

A tables folder holds one ``<name>.parquet`` file or directory per table
(``store_dump``, ``apps``, ``analysed_reviews``, ...). Reads are lazy and
column-pruned, so a job that needs two columns scans two columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from reviewlens.schemas import STORE_RECORD_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_store_records(spark: SparkSession, path: str) -> DataFrame:
    """Landed store records read with the declared record schema (no inference)."""
    return spark.read.schema(STORE_RECORD_SCHEMA).parquet(path)
