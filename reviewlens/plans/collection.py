"""Collection jobs: newest records per app and country with the fallback country."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators import collect, history
from reviewlens.plans.common import load


def newest_per_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 500 newest English records per registered (app, country), with their position."""
    out = collect.newest_per_app(load(spark, tables_dir, "store_dump"), load(spark, tables_dir, "apps"))
    return out.select("app_id", "country", "ingest_seq", "at", "position")


def country_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per registered app: primary-country rows returned and whether the fallback is used."""
    return collect.country_fallback(load(spark, tables_dir, "store_dump"), load(spark, tables_dir, "apps"))


def collect_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collected English records of every registered app, in collection order."""
    return collect.collect_reviews(load(spark, tables_dir, "store_dump"), load(spark, tables_dir, "apps"))


def review_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each store review across repeated fetches, with when it was seen."""
    return history.review_versions(load(spark, tables_dir, "store_dump"), load(spark, tables_dir, "apps"))
