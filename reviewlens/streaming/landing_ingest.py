"""Continuous parsing of dump lines as landing files arrive.

Lines are deduplicated on ``(file_name, line_no)`` in the state store (copies
of a line are identical, so whichever copy arrives first is kept), parsed with
the same rules as the batch ingest, and split into two exactly-once file
sinks: accepted store records and quarantined lines. With a watermark delay on
``fetched_at`` the dedup state is evicted once a file's landing time is older
than the delay; without one the state keeps every key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reviewlens.sources import dump_json

LINES_SCHEMA = "file_name string, line_no long, fetched_at timestamp, payload string"


def parsed_stream(lines: DataFrame, watermark: str | None = None) -> DataFrame:
    if watermark:
        deduped = lines.withWatermark("fetched_at", watermark).dropDuplicates(
            ["file_name", "line_no", "fetched_at"])
    else:
        deduped = lines.dropDuplicates(["file_name", "line_no"])
    return dump_json.parse_lines(deduped)


def start_landing_ingest(spark: SparkSession, landing_dir: str, records_dir: str, quarantine_dir: str,
                         checkpoint_dir: str, max_files_per_trigger: int = 1, watermark: str | None = None,
                         available_now: bool = False) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the accepted-records and quarantine streams; returns both queries."""
    def source() -> DataFrame:
        return (spark.readStream.schema(LINES_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
                .parquet(landing_dir))

    queries = []
    for name, project, target in (("records", dump_json.accepted_records, records_dir),
                                  ("quarantine", dump_json.quarantined_lines, quarantine_dir)):
        writer = (project(parsed_stream(source(), watermark)).writeStream.format("parquet")
                  .outputMode("append").option("path", target)
                  .option("checkpointLocation", f"{checkpoint_dir}/{name}"))
        writer = writer.trigger(availableNow=True) if available_now else writer
        queries.append(writer.start())
    return queries[0], queries[1]
