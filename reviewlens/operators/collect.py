"""Collection from landed store records: newest per app and country, fallback.

The live store request "newest N English reviews of an app in a country, and
a second country when the first returns under a threshold" becomes a ranking
over landed records. The per-(app, country) newest-N runs as a window with a
rank limit, which Spark applies partially on each map task before the
shuffle, so an app holding a large share of the dump sends at most N rows per
task. Collection order numbers rows densely from per-app counts and a running
sum over the (small) app registry - no global window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.sizing import broadcast_if_small

SOURCE = "Google Play"
LIMIT = 500
THRESHOLD = 400
PRIMARY = "et"
FALLBACK = "us"
LANG = "en"
MAX_REGISTRY = 1_000_000


def registered_lang_rows(store_dump: DataFrame, apps: DataFrame, lang: str = LANG) -> DataFrame:
    """Store rows in ``lang`` whose app is registered."""
    registry = broadcast_if_small(apps.select("app_id"), MAX_REGISTRY)
    return store_dump.where(F.col("lang") == lang).join(registry, "app_id", "left_semi")


def newest_per_app(store_dump: DataFrame, apps: DataFrame, limit: int = LIMIT, lang: str = LANG,
                   countries: list[str] | None = None) -> DataFrame:
    """Rank rows newest first within (app, country); keep ranks 1..limit.

    Null posting times rank last; ties go to the lower ``ingest_seq``.
    Output keeps every store column plus ``position``.
    """
    rows = registered_lang_rows(store_dump, apps, lang)
    if countries is not None:
        rows = rows.where(F.col("country").isin(*countries))
    w = Window.partitionBy("app_id", "country").orderBy(F.col("at").desc_nulls_last(), F.col("ingest_seq").asc())
    return rows.withColumn("position", F.row_number().over(w).cast("int")).where(F.col("position") <= limit)


def country_fallback(store_dump: DataFrame, apps: DataFrame, limit: int = LIMIT, threshold: int = THRESHOLD,
                     primary: str = PRIMARY, fallback: str = FALLBACK, lang: str = LANG) -> DataFrame:
    """Per registered app: primary rows returned, whether the fallback is used, fallback rows."""
    rows = registered_lang_rows(store_dump, apps, lang)
    counts = rows.groupBy("app_id").agg(
        F.count_if(F.col("country") == primary).alias("_np"),
        F.count_if(F.col("country") == fallback).alias("_nf"))
    primary_rows = F.least(F.coalesce(F.col("_np"), F.lit(0)), F.lit(limit)).cast("bigint")
    out = apps.select("app_id").join(counts, "app_id", "left").select("app_id", primary_rows.alias("primary_rows"), "_nf")
    used = F.col("primary_rows") < threshold
    return out.select(
        "app_id", "primary_rows", used.alias("fallback_used"),
        F.when(used, F.least(F.coalesce(F.col("_nf"), F.lit(0)), F.lit(limit))).otherwise(F.lit(0))
        .cast("bigint").alias("fallback_rows"))


def collect_reviews(store_dump: DataFrame, apps: DataFrame, limit: int = LIMIT, threshold: int = THRESHOLD,
                    primary: str = PRIMARY, fallback: str = FALLBACK, lang: str = LANG,
                    source: str = SOURCE) -> DataFrame:
    """Collected rows in collection order: apps by ``source_rank``, primary
    country before fallback, newest first; tagged with bank and source."""
    ranked = newest_per_app(store_dump, apps, limit, lang, [primary, fallback])
    decision = country_fallback(store_dump, apps, limit, threshold, primary, fallback, lang)
    registry = apps.select("app_id", "bank", "source_rank").join(decision, "app_id")
    per_app = registry.select(
        "app_id", "bank", "source_rank", "primary_rows", "fallback_rows",
        # One row per registered app: the running sum runs over the registry only.
        F.coalesce(F.sum(F.col("primary_rows") + F.col("fallback_rows")).over(
            Window.orderBy("source_rank", "app_id").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_offset"),
        "fallback_used",
    )
    per_app = broadcast_if_small(per_app, MAX_REGISTRY)
    j = ranked.join(per_app, "app_id")
    keep = (F.col("country") == primary) | ((F.col("country") == fallback) & F.col("fallback_used"))
    within = F.when(F.col("country") == primary, F.col("position")).otherwise(F.col("primary_rows") + F.col("position"))
    return j.where(keep).select(
        (F.col("_offset") + within).cast("bigint").alias("collect_order"),
        "ingest_seq", "app_id", "country", "content", F.col("score").cast("int").alias("score"), "at",
        "bank", F.lit(source).alias("source"))
