"""Report jobs over the analysed review table (and the stored review table).

Each function reads only the columns it needs; the Parquet scan prunes the
rest and pushes the filters down.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import reports
from reviewlens.operators.cleaning import registered_rows
from reviewlens.plans.common import load
from reviewlens.plans.text import tfidf_keywords_raw_from
from reviewlens.session import fresh_dir


def analysed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The analysed review table of ``tables_dir``."""
    return load(spark, tables_dir, "analysed_reviews")


def bank_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews per bank, largest first."""
    return reports.bank_counts(analysed(spark, tables_dir))


def sentiment_distribution(spark: SparkSession, tables_dir: str, keep_null: bool = True) -> DataFrame:
    """Stored reviews per sentiment label, the null label kept as a group."""
    return reports.label_distribution(load(spark, tables_dir, "reviews"), keep_null=keep_null)


def theme_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews per identified theme, largest first."""
    return reports.theme_distribution(analysed(spark, tables_dir))


def sentiment_by_bank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean sentiment per bank, unrounded and to four decimals."""
    return reports.mean_score_by(analysed(spark, tables_dir), "bank")


def sentiment_by_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean sentiment per star rating, with the row count."""
    return reports.mean_score_by(analysed(spark, tables_dir), "rating", with_count=True)


def sentiment_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of stored reviews that carry a sentiment label."""
    return reports.label_coverage(load(spark, tables_dir, "reviews"))


def dataset_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column counts of the analysed table."""
    return reports.dataset_shape(analysed(spark, tables_dir))


def distinct_banks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Banks in order of first appearance."""
    return reports.distinct_banks(analysed(spark, tables_dir))


def theme_by_bank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bank x theme counts, zero-filled, in long form."""
    return reports.zero_filled_counts(analysed(spark, tables_dir), "bank", "identified_theme").orderBy(
        "bank", "identified_theme")


def sentiment_counts_by_bank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bank x label counts, zero-filled, in long form."""
    return reports.label_counts_by_bank(analysed(spark, tables_dir))


def sentiment_share_by_bank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label shares within each bank as percentages of its labelled reviews."""
    return reports.label_share_by_bank(analysed(spark, tables_dir))


def sentiment_stack(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stacked-bar counts, shares and offsets per bank and label."""
    return reports.sentiment_stack(analysed(spark, tables_dir))


def rating_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles, whiskers and outliers of ratings per bank."""
    return reports.rating_box_stats(analysed(spark, tables_dir))


def avg_rating_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Banks ranked by mean star rating."""
    return reports.avg_rating_ranking(analysed(spark, tables_dir))


def theme_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Theme counts within each bank, without zero rows."""
    return reports.theme_frequency(analysed(spark, tables_dir))


def top_themes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three most frequent themes per bank."""
    return reports.top_themes(analysed(spark, tables_dir), 3)


def top_theme(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most frequent theme per bank."""
    return reports.top_theme(analysed(spark, tables_dir))


def monthly_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean sentiment per month and bank over dated reviews."""
    return reports.monthly_mean_score(analysed(spark, tables_dir))


def bank_insights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-bank counts, mean rating, positive/negative shares and top three themes."""
    return reports.bank_insights(analysed(spark, tables_dir))


def bank_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final per-bank scorecard to two decimals."""
    return reports.bank_summary(analysed(spark, tables_dir))


def monthly_rating_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean star rating per month and bank, beside the sentiment trend."""
    return reports.monthly_mean_rating(analysed(spark, tables_dir))


def theme_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly share of each theme within each bank's dated reviews."""
    return reports.monthly_theme_share(analysed(spark, tables_dir))


def reply_rate_by_bank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of store reviews with a bank reply and the median reply delay, per bank."""
    rows = registered_rows(load(spark, tables_dir, "store_dump"), load(spark, tables_dir, "apps"),
                           ("ingest_seq", "at", "reply_content", "replied_at", "bank"))
    return reports.reply_rate(rows)


def busiest_bank(df: DataFrame) -> str | None:
    """The bank with the most rows (ties by name): one small aggregate."""
    row = reports.bank_counts(df).first()
    return row["bank"] if row else None


def slice_reviews(spark: SparkSession, tables_dir: str, bank: str | None = None,
                  label: str | None = None) -> DataFrame:
    """Reviews of one bank (by default the busiest), optionally of one label."""
    df = analysed(spark, tables_dir)
    bank = bank if bank is not None else busiest_bank(df)
    return reports.slice_reviews(df, bank if bank is not None else "", label)


def preview_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First five analysed rows with a 100-character sample of the first review."""
    return reports.preview(analysed(spark, tables_dir))


def report_tables(df: DataFrame) -> dict[str, DataFrame]:
    """Every table behind the insight charts and the final summary."""
    return {
        "sentiment_counts_by_bank": reports.label_counts_by_bank(df),
        "sentiment_share_by_bank": reports.label_share_by_bank(df),
        "sentiment_stack": reports.sentiment_stack(df),
        "rating_box_stats": reports.rating_box_stats(df),
        "avg_rating_ranking": reports.avg_rating_ranking(df),
        "theme_by_bank": reports.zero_filled_counts(df, "bank", "identified_theme"),
        "theme_frequency": reports.theme_frequency(df),
        "monthly_sentiment": reports.monthly_mean_score(df),
        "monthly_rating_trend": reports.monthly_mean_rating(df),
        "theme_trend": reports.monthly_theme_share(df),
        "bank_insights": reports.bank_insights(df),
        "bank_summary": reports.bank_summary(df),
    }


def insights_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                    stop_words: DataFrame | None = None) -> DataFrame:
    """Write every report table (plus raw-text keywords) and return a manifest.

    The manifest has one row per report: its name, where it was written and
    its row count.
    """
    # The report tables all read the same analysed table: keep it cached while
    # they are written (lost blocks are recomputed from the Parquet scan).
    df = analysed(spark, tables_dir).persist()
    target = out_dir or fresh_dir(spark, "insights")
    tables = report_tables(df)
    stops = stop_words if stop_words is not None else load(spark, tables_dir, "stop_words")
    tables["tfidf_keywords_raw"] = tfidf_keywords_raw_from(df, stops)
    manifest = []
    try:
        for name, table in tables.items():
            path = os.path.join(target, name)
            table.write.mode("errorifexists").parquet(path)
            manifest.append((name, path, spark.read.parquet(path).count()))
    finally:
        df.unpersist()
    return spark.createDataFrame(manifest, "report string, path string, n_rows bigint").select(
        "report", "path", F.col("n_rows"))
