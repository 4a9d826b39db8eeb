"""Collect-and-clean operators: registry join, keep-first dedup, audit.

Row order is the ``ingest_seq`` landing sequence (or any unique order key).
"Keep the first row per (text, bank)" is a grouped ``min_by`` with partial
aggregation, so a text repeated by many users ('good') collapses map-side and
never lands in one task; no window over all rows is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.columns import utc_date
from reviewlens.functions.sizing import broadcast_if_small

SOURCE = "Google Play"
DEDUP_KEYS = ("content", "bank")
STORE_COLUMNS = ("ingest_seq", "content", "score", "at", "bank")


def registered_rows(store_dump: DataFrame, apps: DataFrame,
                    columns: tuple[str, ...] = STORE_COLUMNS) -> DataFrame:
    """Store rows whose ``app_id`` is in the registry, with the app's bank.

    Rows of unregistered apps are dropped by the inner join; the registry is
    broadcast when its size is checked to be small.
    """
    registry = broadcast_if_small(apps.select("app_id", "bank"))
    wanted = [c for c in columns if c != "bank"]
    store_cols = list(dict.fromkeys(["app_id", *wanted]))
    return store_dump.select(*store_cols).join(registry, "app_id", "inner").select(*columns)


def dedup_first(df: DataFrame, keys=DEDUP_KEYS, order_col: str = "ingest_seq",
                with_group_size: bool = False) -> DataFrame:
    """One row per ``keys`` group: the row with the lowest ``order_col``.

    Text equality is exact and null keys form one group, as in SQL grouping.
    With ``with_group_size`` a ``_group_rows`` column counts the group's rows.
    """
    cols = df.columns
    aggs = [F.min(c) if c == order_col else F.min_by(c, order_col) for c in cols if c not in keys]
    aggs = [a.alias(c) for a, c in zip(aggs, [c for c in cols if c not in keys])]
    if with_group_size:
        aggs.append(F.count(F.lit(1)).alias("_group_rows"))
    out = df.groupBy(*keys).agg(*aggs)
    extra = ["_group_rows"] if with_group_size else []
    return out.select(*cols, *extra)


def drop_incomplete(df: DataFrame, cols=("content", "score")) -> DataFrame:
    """Drop rows with a null in any of ``cols``; empty strings stay."""
    return df.dropna(subset=list(cols))


def to_clean(df: DataFrame, order_col: str = "ingest_seq", source: str = SOURCE) -> DataFrame:
    """Rename to the clean review columns and normalise the date to a UTC day."""
    return df.select(
        F.col(order_col),
        F.col("content").alias("review"),
        F.col("score").cast("int").alias("rating"),
        utc_date("at").alias("date"),
        F.col("bank"),
        F.lit(source).alias("source"),
    )


def clean_reviews(registered: DataFrame, order_col: str = "ingest_seq", source: str = SOURCE,
                  audit: Observation | None = None) -> DataFrame:
    """Keep-first dedup on (content, bank), then the null filter, then dates.

    Dedup runs first, so a group whose first row lacks a score yields nothing.
    ``audit`` receives the counts of :func:`cleaning_audit` while the rows are
    written; :func:`audit_row` turns them into its row.
    """
    firsts = dedup_first(registered, DEDUP_KEYS, order_col, with_group_size=audit is not None)
    if audit is not None:
        firsts = firsts.observe(audit, *_audit_counts())
    return to_clean(drop_incomplete(firsts), order_col, source)


def _audit_counts() -> list[Column]:
    """Counts over dedup groups: each is its first row and ``_group_rows``."""
    rows = F.coalesce(F.sum("_group_rows"), F.lit(0))
    content, score = F.col("content"), F.col("score")
    return [count.cast("bigint").alias(name) for name, count in {
        "rows_before": rows, "duplicates_removed": rows - F.count(F.lit(1)),
        "missing_reviews": F.count_if(content.isNull()), "missing_ratings": F.count_if(score.isNull()),
        "rows_after": F.count_if(content.isNotNull() & score.isNotNull())}.items()]


def cleaning_audit(registered: DataFrame, order_col: str = "ingest_seq") -> DataFrame:
    """Row counts through cleaning, in one pass over the dedup groups.

    Columns: rows_before, duplicates_removed, missing_reviews, missing_ratings,
    rows_after. Blank or 'N/A' texts are not missing.
    """
    return dedup_first(registered, DEDUP_KEYS, order_col, with_group_size=True).agg(*_audit_counts())


def audit_row(spark: SparkSession, audit: Observation) -> DataFrame:
    """The row of :func:`cleaning_audit` from counts taken while writing."""
    return spark.range(1).select(*(F.lit(n).cast("bigint").alias(name) for name, n in audit.get.items()))


def missing_cells(clean: DataFrame,
                  cols=("review", "rating", "date", "bank", "source")) -> DataFrame:
    """Null cells across ``cols`` in total and as a percentage of all cells."""
    nulls = sum((F.count_if(F.col(c).isNull()) for c in cols), F.lit(0))
    n = F.count(F.lit(1))
    return clean.agg(
        nulls.cast("bigint").alias("null_cells"),
        (F.try_divide(nulls.cast("double"), (n * F.lit(len(cols))).cast("double")) * F.lit(100.0)).alias("null_pct"),
    )
