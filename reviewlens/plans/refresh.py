"""The three stages in order: collect and clean, analyse, rebuild the warehouse."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators import collect
from reviewlens.plans.analysis import AnalysisResult, analyse
from reviewlens.plans.cleaning import clean_stage
from reviewlens.plans.common import load, materialize
from reviewlens.plans.warehouse import LoadResult, rebuild
from reviewlens.session import fresh_dir
from reviewlens.sources.warehouse import Warehouse


@dataclass
class RefreshResult:
    clean: DataFrame
    audit: DataFrame
    analysis: AnalysisResult
    load: LoadResult


def refresh(spark: SparkSession, store_dump: DataFrame, apps: DataFrame, lexicon: DataFrame,
            modifiers: DataFrame, taxonomy: DataFrame, stop_words: DataFrame, lemmas: DataFrame,
            warehouse_root: str | None = None) -> RefreshResult:
    """Collect -> clean (collection order) -> analyse -> rebuild and verify the warehouse.

    Each stage hands off through a stored Parquet dataset in the work folder.
    """
    collected = materialize(spark, collect.collect_reviews(store_dump, apps), "collected")
    cleaned = clean_stage(spark, collected, order_col="collect_order")
    analysis = analyse(spark, cleaned.clean, lexicon, modifiers, taxonomy, stop_words, lemmas, order_col="collect_order")
    store = Warehouse(spark, warehouse_root or fresh_dir(spark, "warehouse"))
    loaded = rebuild(store, apps, analysis.analysed)
    return RefreshResult(cleaned.clean, cleaned.audit, analysis, loaded)


def full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run every stage over the tables and return the final review table."""
    result = refresh(spark, *(load(spark, tables_dir, t) for t in (
        "store_dump", "apps", "lexicon", "modifiers", "taxonomy", "stop_words", "lemmas")))
    return result.load.reviews
