"""Monthly mean sentiment per bank, kept current as analysed reviews arrive.

Rows can belong to any month however old, so there is no watermark: the
aggregation state holds one small row per (month, bank). Each micro-batch
writes the complete, updated result as a new snapshot folder
(``epoch=<batch>-<attempt>``); readers take the newest committed snapshot.
Snapshots are never rewritten, so a restart that replays a batch only adds an
equivalent snapshot and nothing is counted twice.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewlens.schemas import ANALYSED_SCHEMA

_SNAPSHOT = re.compile(r"^epoch=(\d+)-[0-9a-f]+$")


def monthly_aggregate(analysed: DataFrame) -> DataFrame:
    dated = analysed.where(F.col("date").isNotNull() & F.col("bank").isNotNull())
    return dated.groupBy(F.date_format("date", "yyyy-MM").alias("month"), "bank").agg(
        F.avg("sentiment_score").alias("mean_score"), F.count(F.lit(1)).alias("review_count"))


def start_monthly_sentiment(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                            max_files_per_trigger: int = 1, available_now: bool = False) -> StreamingQuery:
    stream = (spark.readStream.schema(ANALYSED_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(landing_dir))

    def write_snapshot(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("errorifexists").parquet(f"{out_dir}/epoch={epoch:012d}-{uuid.uuid4().hex[:8]}")

    writer = (monthly_aggregate(stream).writeStream.outputMode("complete").foreachBatch(write_snapshot)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def latest_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest committed snapshot written by :func:`start_monthly_sentiment`."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(out_dir)
    fs = root.getFileSystem(conf)
    best = None
    if fs.exists(root):
        for status in fs.listStatus(root):
            path = status.getPath()
            m = _SNAPSHOT.match(path.getName())
            if m and fs.exists(path.suffix("/_SUCCESS")):
                key = int(m.group(1))
                if best is None or key > best[0]:
                    best = (key, path.toString())
    if best is None:
        return spark.createDataFrame([], "month string, bank string, mean_score double, review_count bigint")
    return spark.read.parquet(best[1])
