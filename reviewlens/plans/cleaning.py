"""Collect-and-clean jobs over ``store_dump`` and the ``apps`` registry."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession

from reviewlens.operators import cleaning
from reviewlens.operators.ids import assign_dense_ids
from reviewlens.plans.common import current_datasets, load
from reviewlens.sources import csv_io


def registered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store records of registered apps with their bank (the input of cleaning)."""
    return cleaning.registered_rows(load(spark, tables_dir, "store_dump"), load(spark, tables_dir, "apps"))


def dedup_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First store record (lowest ingest_seq) of each exact (content, bank), before null filtering."""
    return cleaning.dedup_first(registered(spark, tables_dir)).select(
        "ingest_seq", "content", "score", "at", "bank")


def cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows in, duplicates removed, missing texts and ratings after dedup, rows out."""
    return cleaning.cleaning_audit(registered(spark, tables_dir))


@dataclass
class CleanResult:
    clean: DataFrame   # the clean dataset as written, read back
    audit: DataFrame   # rows in, duplicates removed, missing texts/ratings, rows out


def clean_stage(spark: SparkSession, rows: DataFrame, order_col: str = "ingest_seq") -> CleanResult:
    """Clean registered rows and make the result the current ``clean`` dataset.

    The rows are deduplicated once: the audit is counted while they are
    written. Both replace those of an earlier run in one step.
    """
    store, audit = current_datasets(spark), Observation()
    written = {"clean": store.write("clean", cleaning.clean_reviews(rows, order_col, audit=audit))}
    written["cleaning-audit"] = store.write("cleaning-audit", cleaning.audit_row(spark, audit))
    store.publish(written)
    return CleanResult(*map(store.read_folder, written.values()))


def clean_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean review table: keep-first dedup, then drop incomplete rows, UTC dates.

    The table and its cleaning audit replace those of an earlier run.
    """
    return clean_stage(spark, registered(spark, tables_dir)).clean


def missing_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null cells of the clean table's five columns, in total and as a percentage."""
    return cleaning.missing_cells(cleaning.clean_reviews(registered(spark, tables_dir)))


def assign_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense ids 1..N over the store dump in ingest_seq order."""
    dump = load(spark, tables_dir, "store_dump").select("ingest_seq")
    return assign_dense_ids(dump, "ingest_seq", "review_id")


def run_clean_stage(spark: SparkSession, store_dump: DataFrame, apps: DataFrame, out_path: str) -> CleanResult:
    """Clean the store records of registered apps and write the clean CSV dataset.

    The dataset replaces the one at ``out_path``; the audit is counted while
    it is written.
    """
    audit = Observation()
    csv_io.write_clean_csv(cleaning.clean_reviews(cleaning.registered_rows(store_dump, apps), audit=audit), out_path)
    return CleanResult(csv_io.read_dataset(spark, out_path), cleaning.audit_row(spark, audit))
