"""Parsing landed dump lines into store records, with a quarantine of bad lines."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reviewlens.plans.common import load, materialize
from reviewlens.sources import dump_json


@dataclass
class IngestResult:
    records: DataFrame
    quarantine: DataFrame
    counts: DataFrame


def ingest(spark: SparkSession, lines: DataFrame) -> IngestResult:
    """Dedup repeated lines, parse once, store accepted records, rejects and their counts."""
    parsed = materialize(spark, dump_json.parse_lines(dump_json.distinct_lines(lines)), "parsed-dump")
    return IngestResult(materialize(spark, dump_json.accepted_records(parsed), "store-records"),
                        materialize(spark, dump_json.quarantined_lines(parsed), "quarantine"),
                        materialize(spark, dump_json.ingest_counts(parsed), "ingest-counts"))


def ingest_dump_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted store records parsed from the landed dump lines."""
    return ingest(spark, load(spark, tables_dir, "dump_records")).records
