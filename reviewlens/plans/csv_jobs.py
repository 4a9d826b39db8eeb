"""CSV interchange jobs: write a dataset, replacing the previous one, and read it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators import cleaning
from reviewlens.plans import cleaning as cleaning_plans
from reviewlens.plans.common import load
from reviewlens.session import fresh_dir
from reviewlens.sources import csv_io


def write_clean_csv(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the clean review table as CSV and read it back; the dataset is written
    twice, so the rows returned are what a rerun over an existing dataset leaves."""
    clean = cleaning.clean_reviews(cleaning_plans.registered(spark, tables_dir))
    target = path or fresh_dir(spark, "clean-csv")
    csv_io.write_clean_csv(clean, target)
    csv_io.write_clean_csv(clean, target)
    return csv_io.read_dataset(spark, target)


def write_analysis_csv(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the nine analysed columns as CSV and read them back; written twice, so the
    rows returned are what a rerun leaves."""
    analysed = load(spark, tables_dir, "analysed_reviews")
    target = path or fresh_dir(spark, "analysis-csv")
    csv_io.write_analysis_csv(analysed, target)
    csv_io.write_analysis_csv(analysed, target)
    return csv_io.read_dataset(spark, target)
