"""What one-star reviews and bank replies say about a bank's service over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.columns import utc_date
from reviewlens.operators.cleaning import dedup_first
from reviewlens.operators.themes import assign_theme, load_taxonomy

STORE_REVIEW = ("app_id", "review_uid")


def reply_effect(records: DataFrame) -> DataFrame:
    """How stars change after a bank replies, and without a reply, per ``bank`` and ``answered``.

    ``records(app_id, review_uid, ingest_seq, score, at, replied_at, bank)``
    holds each store review as often as it was fetched. A review with a reply
    starts at its last version from before the reply, any other at its first.
    Reviews fetched once, and those without stars at the start or end, are left
    out. Every step is a grouping with partial aggregation, so a review with
    very many versions is reduced where it is read.
    """
    by_age = F.col("ingest_seq")
    ends = records.groupBy(*STORE_REVIEW, "bank").agg(
        F.count("*").alias("versions"), F.min_by("score", by_age).alias("first"), F.max_by("score", by_age).alias("last"),
        F.max_by("replied_at", by_age).alias("reply")).where("versions > 1")
    answered = ends.where("reply is not null").select(*STORE_REVIEW, "reply")
    before = records.select(*STORE_REVIEW, "ingest_seq", "score", "at").join(answered, [*STORE_REVIEW]).where(
        "at <= reply").groupBy(*STORE_REVIEW).agg(F.max_by("score", by_age).alias("before"))
    change = ends.join(before, [*STORE_REVIEW], "left").select(
        "bank", F.col("reply").isNotNull().alias("answered"),
        (F.col("last") - F.when(F.col("reply").isNull(), F.col("first")).otherwise(F.col("before"))).alias("change"))
    return change.where("change is not null").groupBy("bank", "answered").agg(
        F.count("*").alias("review_count"), F.count_if(F.col("change") > 0).alias("raised_count"),
        F.count_if(F.col("change") < 0).alias("lowered_count"), F.avg("change").alias("mean_change"))


def complaint_surges(records: DataFrame, taxonomy: DataFrame, weeks: int = 26, least: int = 5,
                     deviations: int = 3, preset: str = "script") -> DataFrame:
    """Weeks in which a bank got far more one-star reviews than in the weeks before.

    ``records(app_id, review_uid, ingest_seq, score, at, content, bank)`` may
    repeat a store review; its first version counts. A week surges when it has
    at least ``least`` complaints and more than the mean of the ``weeks`` before
    plus ``deviations`` standard deviations. Returns ``bank, week`` (its Monday),
    ``complaint_count, usual_count`` (that mean) and ``top_theme``.
    """
    order = [name for name, _ in load_taxonomy(taxonomy, preset)]
    reviews = dedup_first(records, STORE_REVIEW).where("at is not null").select(
        "bank", F.trunc(utc_date("at"), "week").alias("week"), F.when(F.col("score") == 1, 1).otherwise(0).alias("bad"), "content")
    themes = assign_theme(reviews, taxonomy, preset, "content", "theme").groupBy("bank", "week", "theme").agg(
        F.sum("bad").alias("n"))
    place = F.array_position(F.array(*map(F.lit, order)), F.col("theme")) if order else F.lit(0)
    rank = F.struct(-F.col("n"), F.when(place == 0, len(order) + 1).otherwise(place))
    found = themes.groupBy("bank", "week").agg(F.sum("n").alias("n"), F.min_by("theme", rank).alias("top_theme"))

    # From here on there is one row per bank and week.
    spans = found.groupBy("bank").agg(F.explode(F.sequence(F.min("week"), F.max("week"), F.expr("interval 7 days"))).alias("week"))
    before = Window.partitionBy("bank").orderBy("week").rowsBetween(-weeks, -1)
    n = F.col("complaint_count")
    usual = spans.join(found, ["bank", "week"], "left").withColumn("complaint_count", F.coalesce("n", F.lit(0))).select(
        "bank", "week", "complaint_count", "top_theme", F.count("*").over(before).alias("known"),
        F.sum(n).over(before).alias("total"), F.sum(n * n).over(before).alias("squares"))
    # The mean and the deviation times the number of weeks, squared: whole numbers, so nothing is rounded.
    above = n * weeks - F.col("total")
    surge = (above > 0) & (above * above > deviations ** 2 * (weeks * F.col("squares") - F.col("total") * F.col("total")))
    return usual.where((F.col("known") == weeks) & (n >= least) & surge).select(
        "bank", "week", "complaint_count", (F.col("total") / weeks).alias("usual_count"), "top_theme")
