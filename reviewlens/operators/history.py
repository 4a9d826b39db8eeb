"""Versions of store reviews across repeated fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.sizing import broadcast_if_small


def review_versions(store_dump: DataFrame, apps: DataFrame) -> DataFrame:
    """One row per version of each registered app's reviews, oldest first.

    The fetches of a review, an ``(app_id, review_uid)`` pair, are taken in
    landing order. A version starts where text or stars differ from the fetch
    before; its row says when it was first seen, how often, and when the next
    version replaced it. Only the first rows of versions are sorted again.
    """
    rows = store_dump.join(broadcast_if_small(apps.select("app_id")), "app_id", "left_semi").select(
        "app_id", "review_uid", "ingest_seq", "content", "score", "at", "fetched_at")
    landed = Window.partitionBy("app_id", "review_uid").orderBy("ingest_seq")
    changed = (F.lag("ingest_seq").over(landed).isNull()
               | ~F.lag("content").over(landed).eqNullSafe(F.col("content"))
               | ~F.lag("score").over(landed).eqNullSafe(F.col("score")))
    rows = rows.select("*", changed.alias("_starts"), F.row_number().over(landed).alias("_nth"),
                       F.count("*").over(Window.partitionBy("app_id", "review_uid")).alias("_fetches"))
    following = F.lead("_nth").over(landed)
    return rows.where("_starts").select(
        "app_id", "review_uid", F.row_number().over(landed).alias("version"), "content", "score", "at",
        F.col("fetched_at").alias("seen_from"), F.lead("fetched_at").over(landed).alias("seen_to"),
        (F.coalesce(following, F.col("_fetches") + 1) - F.col("_nth")).cast("bigint").alias("fetch_count"),
        following.isNull().alias("is_current"))
