"""Jobs on what reviewers say about releases and themes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import cleaning, complaints, opinions, sentiment
from reviewlens.plans.common import load, materialize


def _scored(spark: SparkSession, tables_dir: str, rows: DataFrame, id_col: str, text_col: str) -> DataFrame:
    lexicon, modifiers, idioms = (load(spark, tables_dir, t) for t in ("lexicon", "modifiers", "idioms"))
    return sentiment.add_sentiment(rows, lexicon, modifiers, id_col, text_col, idioms=idioms)


def release_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean sentiment and star rating of the clean reviews per bank and app version."""
    rows = cleaning.registered_rows(load(spark, tables_dir, "store_dump"), load(spark, tables_dir, "apps"),
                                    (*cleaning.STORE_COLUMNS, "app_version"))
    clean = cleaning.drop_incomplete(cleaning.dedup_first(rows)).where("app_version is not null").select(
        "ingest_seq", "bank", "app_version", F.col("score").alias("rating"), F.col("content").alias("review"))
    clean = materialize(spark, clean, "release-reviews")
    return opinions.release_sentiment(_scored(spark, tables_dir, clean, "ingest_seq", "review"))


def drivers_and_pain_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each bank's satisfaction drivers and pain points: how sentences that mention a theme speak of it."""
    found = opinions.theme_sentences(load(spark, tables_dir, "analysed_reviews"), load(spark, tables_dir, "taxonomy"))
    found = materialize(spark, found, "theme-sentences")
    return opinions.drivers_and_pain_points(_scored(spark, tables_dir, found, "id", "sentence"))


def reply_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether reviewers change their stars after the bank replies, beside those who got no reply."""
    columns = ("app_id", "review_uid", "ingest_seq", "score", "at", "replied_at", "bank")
    return complaints.reply_effect(cleaning.registered_rows(
        load(spark, tables_dir, "store_dump"), load(spark, tables_dir, "apps"), columns))


def complaint_surges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weeks with far more one-star reviews of a bank than usual, and what they were about."""
    columns = ("app_id", "review_uid", "ingest_seq", "score", "at", "content", "bank")
    rows = cleaning.registered_rows(load(spark, tables_dir, "store_dump"), load(spark, tables_dir, "apps"), columns)
    return complaints.complaint_surges(rows, load(spark, tables_dir, "taxonomy"))
