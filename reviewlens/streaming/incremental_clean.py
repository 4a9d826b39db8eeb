"""Continuous cleaning of store records as they land.

The stream reads landed store-record files in arrival order. Per
``(content, bank)`` key, the first record ever seen (lowest ``ingest_seq``
within the micro-batch in which the key first appears) decides the key for
good: it is emitted once if it has both text and score, and the key is
remembered either way, so a later complete copy of an incomplete first record
is never emitted. The remembered keys live in Spark's checkpointed state
store (use the RocksDB provider for large key sets); the sink is Spark's
exactly-once file sink, so a stop and restart at any point gives the same
final rows with no repeats or losses.

Each micro-batch is first reduced to one row per key, in Arrow columns and
many keys at a time; Spark's streaming deduplication then drops the keys of
earlier batches. Rows are also reduced where they are read, so a text that
makes up much of a batch leaves little to the one task that decides its key.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewlens.functions.columns import utc_date
from reviewlens.functions.sizing import broadcast_if_small
from reviewlens.schemas import STORE_RECORD_SCHEMA

# Ship the functions on rows by value, so Python workers need not import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SOURCE = "Google Play"
KEYS = ["review", "bank"]
ROWS_AT_ONCE = 100_000


def _lowest(rows: pa.Table) -> pa.Table:
    """The row with the lowest sequence of each key; null texts are one key."""
    rows = rows.sort_by("ingest_seq")
    places = rows.select(KEYS).append_column("place", pa.array(np.arange(len(rows))))
    return rows.take(places.group_by(KEYS, use_threads=False).aggregate([("place", "min")])["place_min"])


def _first_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _lowest(pa.Table.from_batches([batch])).to_batches()


def _first_per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lowest row of each key among all rows of a task, which holds one row per key and some new ones."""
    held, count, most = [], 0, ROWS_AT_ONCE
    for batch in batches:
        held.append(batch)
        count += batch.num_rows
        if count > most:
            held = _lowest(pa.Table.from_batches(held)).to_batches()
            count = sum(b.num_rows for b in held)
            most = max(ROWS_AT_ONCE, 2 * count)
    if held:
        yield from _lowest(pa.Table.from_batches(held)).to_batches(ROWS_AT_ONCE)


def clean_stream(records: DataFrame, apps: DataFrame, source: str = SOURCE) -> DataFrame:
    """Streaming clean rows from a stream of store records and the static registry."""
    registry = broadcast_if_small(apps.select("app_id", "bank"))
    rows = records.select("ingest_seq", "app_id", "content", "score", "at").join(registry, "app_id")
    shaped = rows.select(
        "ingest_seq", F.col("content").alias("review"), F.col("score").cast("int").alias("rating"),
        utc_date("at").alias("date"), "bank", F.lit(source).alias("source"))
    firsts = (shaped.mapInArrow(_first_per_batch, shaped.schema).repartition(*KEYS)
              .mapInArrow(_first_per_task, shaped.schema))
    return firsts.dropDuplicates(KEYS).dropna(subset=["review", "rating"])


def start_incremental_clean(spark: SparkSession, landing_dir: str, apps: DataFrame, sink_dir: str,
                            checkpoint_dir: str, max_files_per_trigger: int = 1,
                            available_now: bool = False) -> StreamingQuery:
    """Start the stream from ``landing_dir`` (Parquet store-record files) into ``sink_dir``."""
    records = (spark.readStream.schema(STORE_RECORD_SCHEMA)
               .option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing_dir))
    writer = (clean_stream(records, apps).writeStream.format("parquet").outputMode("append")
              .option("path", sink_dir).option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
