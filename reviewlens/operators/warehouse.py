"""Warehouse operators: bank seeds, fact rows, constraint and key checks.

Joins to the bank dimension are equi-joins on the exact name or id. The bank
table is a dimension (one row per bank) and is broadcast after a size check;
for the left joins that keep every bank, reviews are aggregated by ``bank_id``
first, so the big side is reduced before it meets the preserved side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.columns import nan_to_null, prefix_code_points
from reviewlens.functions.sizing import broadcast_if_small
from reviewlens.operators.ids import assign_dense_ids
from reviewlens.schemas import LENGTH_LIMITS, REVIEW_FACT_COLUMNS

MAX_TEXT = 2000
ANALYSIS_COLUMNS = ("sentiment_label", "sentiment_score", "identified_theme")


def bank_seeds(apps: DataFrame) -> DataFrame:
    """One seed per registry bank at its lowest ``source_rank``: (bank_name, app_name, source_rank)."""
    first = apps.groupBy("bank").agg(F.min_by(F.struct("source_rank", "app_id"), "source_rank").alias("f"))
    return first.select(F.col("bank").alias("bank_name"), F.col("f.app_id").alias("app_name"),
                        F.col("f.source_rank").alias("source_rank"))


def new_banks(apps: DataFrame) -> DataFrame:
    """A fresh bank table from the registry: ids 1..B in registry order."""
    seeds = bank_seeds(apps)
    return assign_dense_ids(seeds, "source_rank", "bank_id").select("bank_id", "bank_name", "app_name")


def banks_to_insert(banks: DataFrame, apps: DataFrame) -> DataFrame:
    """Seeds whose exact name is not stored yet, ids continuing after the stored maximum."""
    m = banks.agg(F.max("bank_id")).first()[0] or 0
    missing = bank_seeds(apps).join(banks.select("bank_name"), "bank_name", "left_anti")
    return assign_dense_ids(missing, "source_rank", "bank_id", start=int(m) + 1).select(
        "bank_id", "bank_name", "app_name")


def resolve_bank_id(analysed: DataFrame, banks: DataFrame) -> DataFrame:
    """Every analysed row with the stored ``bank_id`` of its exact bank name (or null) and ``loaded``."""
    dim = broadcast_if_small(banks.select(F.col("bank_name").alias("bank"), "bank_id").where(F.col("bank").isNotNull()))
    out = analysed.join(dim, "bank", "left")
    return out.withColumn("loaded", F.col("bank_id").isNotNull())


def prepare_fact_rows(analysed: DataFrame, banks: DataFrame) -> DataFrame:
    """Warehouse fact rows for analysed rows of known banks (analysed id kept).

    Text is cut to 2,000 code points, a NaN score becomes null and absent
    analysis columns (a clean-only dataset) are null.
    """
    resolved = resolve_bank_id(analysed, banks).where(F.col("loaded"))
    cols = set(analysed.columns)

    def opt(name: str, dtype: str):
        return (F.col(name) if name in cols else F.lit(None)).cast(dtype)

    return resolved.select(
        F.col("review_id").cast("bigint").alias("review_id"),
        F.col("bank_id").cast("bigint").alias("bank_id"),
        prefix_code_points(F.col("review").cast("string"), MAX_TEXT).alias("review_text"),
        F.col("rating").cast("int").alias("rating"),
        F.col("date").cast("date").alias("review_date"),
        opt("sentiment_label", "string").alias("sentiment_label"),
        nan_to_null(opt("sentiment_score", "double")).alias("sentiment_score"),
        opt("identified_theme", "string").alias("identified_theme"),
        F.col("source").cast("string").alias("source"),
    )


def renumber_facts(facts: DataFrame, start: int = 1) -> DataFrame:
    """New review ids ``start..`` in the order of the incoming ``review_id``."""
    return assign_dense_ids(facts.withColumnRenamed("review_id", "_src_id"), "_src_id", "review_id", start=start) \
        .select(*REVIEW_FACT_COLUMNS)


def skipped_rows(analysed: DataFrame, banks: DataFrame) -> DataFrame:
    """Analysed rows whose bank name matches no stored bank (not loaded)."""
    return resolve_bank_id(analysed, banks).where(~F.col("loaded")).drop("bank_id", "loaded")


def orphan_reviews(reviews: DataFrame, banks: DataFrame) -> DataFrame:
    """Reviews whose non-null ``bank_id`` matches no bank (foreign-key violations)."""
    ids = broadcast_if_small(banks.select("bank_id").where(F.col("bank_id").isNotNull()))
    return reviews.where(F.col("bank_id").isNotNull()).join(ids, "bank_id", "left_anti").select("review_id", "bank_id")


def check_constraints(banks: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every broken schema rule as ``(table_name, row_key, rule)``.

    Reviews: rating outside 1..5, duplicate review_id, over-long label, theme
    or source. Banks: duplicate id, missing name, duplicate name, over-long
    name or app name. Nulls pass every rule except a missing bank name.
    """
    def key_dupes(df: DataFrame, key: str) -> DataFrame:
        return df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(key)

    def too_long(df: DataFrame, key: str, limits: dict[str, int]):
        cond = F.lit(False)
        for name, n in limits.items():
            cond = cond | F.coalesce(F.length(name) > n, F.lit(False))
        return df.where(cond).select(F.col(key))

    parts = []
    r = reviews
    parts.append(r.where(F.col("rating").isNotNull() & ~F.col("rating").between(1, 5))
                 .select(F.lit("reviews").alias("table_name"), F.col("review_id").alias("row_key"),
                         F.lit("rating_range").alias("rule")))
    parts.append(key_dupes(r.where(F.col("review_id").isNotNull()), "review_id").select(
        F.lit("reviews").alias("table_name"), F.col("review_id").alias("row_key"), F.lit("duplicate_key").alias("rule")))
    parts.append(too_long(r, "review_id", LENGTH_LIMITS["reviews"]).select(
        F.lit("reviews").alias("table_name"), F.col("review_id").alias("row_key"), F.lit("too_long").alias("rule")))
    b = banks
    parts.append(key_dupes(b.where(F.col("bank_id").isNotNull()), "bank_id").select(
        F.lit("banks").alias("table_name"), F.col("bank_id").alias("row_key"), F.lit("duplicate_key").alias("rule")))
    parts.append(b.where(F.col("bank_name").isNull()).select(
        F.lit("banks").alias("table_name"), F.col("bank_id").alias("row_key"), F.lit("name_missing").alias("rule")))
    names = Window.partitionBy("bank_name")
    parts.append(b.where(F.col("bank_name").isNotNull()).withColumn("_n", F.count(F.lit(1)).over(names))
                 .where(F.col("_n") > 1).select(F.lit("banks").alias("table_name"), F.col("bank_id").alias("row_key"),
                                                F.lit("duplicate_name").alias("rule")))
    parts.append(too_long(b, "bank_id", LENGTH_LIMITS["banks"]).select(
        F.lit("banks").alias("table_name"), F.col("bank_id").alias("row_key"), F.lit("too_long").alias("rule")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", F.col("row_key").cast("bigint"), "rule").distinct()


def verify_review_counts(banks: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reviews per stored bank, 0 when none, largest first."""
    counts = reviews.where(F.col("bank_id").isNotNull()).groupBy("bank_id").agg(
        F.count("review_id").alias("_n"))
    out = banks.join(counts, "bank_id", "left").select(
        "bank_name", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("review_count"))
    return out.orderBy(F.col("review_count").desc(), F.col("bank_name"))


def verify_avg_rating(banks: DataFrame, reviews: DataFrame) -> DataFrame:
    """Exact mean rating per stored bank, rounded to 2 places with halves away from zero."""
    sums = reviews.where(F.col("bank_id").isNotNull()).groupBy("bank_id").agg(
        F.sum("rating").alias("_s"), F.count("rating").alias("_c"))
    # In whole hundredths, so the mean is rounded once however many ratings there are.
    avg = F.when(F.col("_c") > 0, F.expr("cast(sign(_s) as bigint) * ((200 * abs(_s) + _c) div (2 * _c)) * 0.01BD"))
    out = banks.join(sums, "bank_id", "left").select("bank_name", avg.cast("decimal(38,2)").alias("avg_rating"))
    return out.orderBy(F.col("avg_rating").desc_nulls_first(), F.col("bank_name"))


def verify_nulls(reviews: DataFrame) -> DataFrame:
    """Null counts of text, rating and label; all null on an empty table."""
    def nulls(c: str):
        return F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).cast("bigint")
    return reviews.agg(nulls("review_text").alias("null_reviews"), nulls("rating").alias("null_ratings"),
                       nulls("sentiment_label").alias("null_sentiment"))


def reviews_with_bank_name(reviews: DataFrame, banks: DataFrame) -> DataFrame:
    """Every review row unchanged plus the bank name of its id (null when unknown)."""
    dim = broadcast_if_small(banks.select("bank_id", "bank_name").where(F.col("bank_id").isNotNull()))
    return reviews.join(dim, "bank_id", "left").select(*reviews.columns, "bank_name")
