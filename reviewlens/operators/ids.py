"""Dense surrogate ids 1..N in row order, without a single-partition window.

Spark rows have no order, so the order is an explicit key column (a landing
sequence, a collection order or an earlier id); it must be integral and
unique. The key range is cut into buckets; each bucket is counted, a running
sum over the small count table gives each bucket's offset, and
``row_number`` within the bucket adds the rest. The count table has a proven
bound (about ``n / rows_per_bucket`` rows) and is broadcast, and the ids
depend only on the key values, never on how the data is partitioned.

Dense keys (a span at most a few times the row count) use equal-width
buckets, each holding at most ``width`` rows because keys are unique. Sparse
or clustered keys use bucket bounds from approximate quantiles of the key,
so no bucket holds much more than its share even when a third of the keys
sit in a narrow range.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 1_000_000
DENSE_SPAN_FACTOR = 4


def _bucketed(df: DataFrame, order_col: str, lo: int, hi: int, n: int, rows_per_bucket: int) -> DataFrame:
    n_buckets = max(1, math.ceil(n / rows_per_bucket))
    span = hi - lo + 1
    if n_buckets == 1:
        return df.withColumn("_bucket", F.lit(0).cast("bigint"))
    if span <= DENSE_SPAN_FACTOR * n:
        width = max(1, math.ceil(span / n_buckets))
        return df.withColumn("_bucket", F.floor((F.col(order_col) - F.lit(lo)) / F.lit(width)))
    probs = [i / n_buckets for i in range(1, n_buckets)]
    cuts = df.agg(F.percentile_approx(order_col, probs, 10 * n_buckets).alias("q")).first()["q"]
    splits = [float("-inf"), *sorted({float(c) for c in cuts if lo < c <= hi}), float("inf")]
    keyed = df.withColumn("_key_d", F.col(order_col).cast("double"))
    out = Bucketizer(splits=splits, inputCol="_key_d", outputCol="_bucket_d").transform(keyed)
    return out.withColumn("_bucket", F.col("_bucket_d").cast("bigint")).drop("_key_d", "_bucket_d")


def assign_dense_ids(df: DataFrame, order_col: str, id_col: str = "review_id",
                     start: int = 1, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add ``id_col`` = ``start - 1 +`` rank of ``order_col`` (ascending).

    Runs one small aggregate (min, max, count of the key) to size the buckets,
    so give it a materialised or cheaply scanned input.
    """
    stats = df.agg(F.min(order_col).alias("lo"), F.max(order_col).alias("hi"),
                   F.count(order_col).alias("n")).first()
    if stats is None or not stats["n"]:
        return df.withColumn(id_col, F.lit(None).cast("bigint"))
    lo, hi, n = int(stats["lo"]), int(stats["hi"]), int(stats["n"])
    keyed = _bucketed(df, order_col, lo, hi, n, rows_per_bucket)
    # Null keys come first, as in any ascending order.
    keyed = keyed.withColumn("_bucket", F.coalesce("_bucket", F.lit(-1)))
    offsets = (
        keyed.groupBy("_bucket").agg(F.count("*").alias("_n"))
        # The count table has about n / rows_per_bucket rows, so one ordered pass is cheap.
        .withColumn("_offset", F.coalesce(
            F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)))
        .select("_bucket", "_offset")
    )
    within = Window.partitionBy("_bucket").orderBy(F.col(order_col))
    return (
        keyed.join(F.broadcast(offsets), "_bucket")
        .withColumn(id_col, (F.lit(start - 1) + F.col("_offset") + F.row_number().over(within)).cast("bigint"))
        .drop("_bucket", "_offset")
    )
