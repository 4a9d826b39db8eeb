"""Streaming jobs on small landing folders built here, stopped and restarted."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

import pytest

from reviewlens.schemas import ANALYSED_SCHEMA
from reviewlens.streaming.monthly_sentiment import latest_snapshot, start_monthly_sentiment


def _land(spark, folder, batches):
    """Write each batch as one Parquet file, oldest first."""
    base = time.time() - 100
    for i, rows in enumerate(batches):
        out = os.path.join(folder, f"staging{i}")
        spark.createDataFrame(rows, ANALYSED_SCHEMA).coalesce(1).write.parquet(out)
        for name in os.listdir(out):
            if name.endswith(".parquet"):
                target = os.path.join(folder, "landing", f"chunk{i:03d}.parquet")
                os.makedirs(os.path.dirname(target), exist_ok=True)
                os.rename(os.path.join(out, name), target)
                os.utime(target, (base + i, base + i))


def _row(rid, date, bank, score):
    return (rid, "text", 5, date, bank, "app store", "positive", score, "General")


@pytest.mark.parametrize("stop_after_first", [False, True])
def test_monthly_sentiment_updates_old_months(spark, stop_after_first):
    root = tempfile.mkdtemp(prefix="stream-test-")
    d = dt.date
    batches = [
        [_row(1, d(2024, 1, 5), "A", 0.5), _row(2, d(2024, 2, 1), "A", -0.5), _row(3, None, "A", 1.0)],
        [_row(4, d(2024, 1, 20), "A", 0.1), _row(5, d(2024, 2, 2), "B", 0.2)],
        [_row(6, d(2019, 3, 3), "B", -1.0)],
    ]
    _land(spark, root, batches)
    out, ckpt = os.path.join(root, "out"), os.path.join(root, "ckpt")
    landing = os.path.join(root, "landing")
    if stop_after_first:
        q = start_monthly_sentiment(spark, landing, out, ckpt, 1)
        deadline = time.time() + 60
        while time.time() < deadline and not any(p.get("numInputRows", 0) for p in q.recentProgress):
            time.sleep(0.2)
        q.stop()
    q = start_monthly_sentiment(spark, landing, out, ckpt, 1, available_now=True)
    q.awaitTermination()
    got = {(r["month"], r["bank"]): (r["mean_score"], r["review_count"]) for r in latest_snapshot(spark, out).collect()}
    assert set(got) == {("2024-01", "A"), ("2024-02", "A"), ("2024-02", "B"), ("2019-03", "B")}
    assert got[("2024-01", "A")] == (pytest.approx(0.3), 2)
    assert got[("2019-03", "B")] == (pytest.approx(-1.0), 1)


def test_incremental_clean_keeps_first_record_across_batches(spark):
    from reviewlens.schemas import STORE_RECORD_SCHEMA
    from reviewlens.streaming.incremental_clean import start_incremental_clean
    root = tempfile.mkdtemp(prefix="stream-clean-")
    at = dt.datetime(2024, 5, 6, 23, 30, tzinfo=dt.timezone.utc)

    def rec(seq, app, content, score):
        return (seq, app, "en", "et", f"u{seq}", None, content, score, 0, None, at, None, None, at)

    batches = [
        [rec(1, "a1", "good", 5), rec(2, "a1", "slow", None), rec(3, "zz", "good", 4)],
        [rec(4, "a1", "good", 1), rec(5, "a1", "slow", 2), rec(6, "a2", "good", 3), rec(7, "a1", None, 3)],
        [rec(8, "a1", "Good", 4), rec(9, "a2", "good", 2)],
    ]
    base = time.time() - 100
    for i, rows in enumerate(batches):
        out = os.path.join(root, f"staging{i}")
        spark.createDataFrame(rows, STORE_RECORD_SCHEMA).coalesce(1).write.parquet(out)
        for name in os.listdir(out):
            if name.endswith(".parquet"):
                target = os.path.join(root, "landing", f"chunk{i:03d}.parquet")
                os.makedirs(os.path.dirname(target), exist_ok=True)
                os.rename(os.path.join(out, name), target)
                os.utime(target, (base + i, base + i))
    apps = spark.createDataFrame([("a1", "A", 1), ("a2", "B", 2)], "app_id string, bank string, source_rank int")
    sink, ckpt = os.path.join(root, "sink"), os.path.join(root, "ckpt")
    q = start_incremental_clean(spark, os.path.join(root, "landing"), apps, sink, ckpt, 1, available_now=True)
    q.awaitTermination()
    got = sorted((r["ingest_seq"], r["review"], r["rating"], r["bank"], r["date"]) for r in spark.read.parquet(sink).collect())
    assert got == [(1, "good", 5, "A", dt.date(2024, 5, 6)), (6, "good", 3, "B", dt.date(2024, 5, 6)),
                   (8, "Good", 4, "A", dt.date(2024, 5, 6))]


def test_incremental_clean_reduces_many_texts_at_a_time(spark, capsys, monkeypatch):
    """Made-up rows: 3,000 texts of one or two banks, each three times, in batches that are reduced in between."""
    import pyarrow as pa

    from reviewlens.schemas import STORE_RECORD_SCHEMA
    from reviewlens.streaming import incremental_clean
    monkeypatch.setattr(incremental_clean, "ROWS_AT_ONCE", 500)
    rows = [{"ingest_seq": 9_000 - i, "review": None if i % 3_000 == 7 else f"text {i % 3_000}", "bank": "AB"[i % 2]}
            for i in range(9_000)]
    batches = [pa.RecordBatch.from_pylist(rows[i:i + 700]) for i in range(0, 9_000, 700)]
    got = [r for b in incremental_clean._first_per_task(iter(batches)) for r in b.to_pylist()]
    assert sorted(got, key=lambda r: -r["ingest_seq"]) == rows[6_000:]

    records = spark.readStream.schema(STORE_RECORD_SCHEMA).parquet(tempfile.mkdtemp(prefix="stream-plan-"))
    apps = spark.createDataFrame([("a1", "A")], "app_id string, bank string")
    incremental_clean.clean_stream(records, apps).explain()
    plan = capsys.readouterr().out
    assert "Deduplicate" in plan and "FlatMapGroups" not in plan
