"""Updating and completing a stored warehouse, against plain loops over the same records."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from reviewlens.plans import upkeep
from reviewlens.plans.common import load
from reviewlens.plans.ingest import ingest_dump_records
from reviewlens.plans.warehouse import seeded_warehouse


def label(score):
    return "positive" if score >= 0.05 else "negative" if score <= -0.05 else "neutral"


def expected_rows(spark, tables_dir):
    """``review_id, bank_id, text, rating, date, source`` of the reviews to append."""
    bank_of = {r.app_id: r.bank for r in load(spark, tables_dir, "apps").collect()}
    ids = {}
    for r in load(spark, tables_dir, "banks").collect():
        ids[r.bank_name] = min(r.bank_id, ids.get(r.bank_name, r.bank_id))
    stored = load(spark, tables_dir, "reviews").collect()
    known = {(r.bank_id, r.review_text) for r in stored}
    records = ingest_dump_records(spark, tables_dir).collect()
    firsts = {}
    for r in sorted(records, key=lambda r: (r.fetched_at, r.file_name.encode(), r.line_no)):
        if r.app_id in bank_of:
            firsts.setdefault((r.content, bank_of[r.app_id]), r)
    new = [(ids[bank], r.content[:2000], r.score, r.at and r.at.date(), "Google Play")
           for (_, bank), r in firsts.items() if r.content is not None and r.score is not None and bank in ids]
    new = [row for row in new if row[:2] not in known]
    last = max((r.review_id for r in stored), default=0)
    return [(last + i, *row) for i, row in enumerate(new, 1)]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_update_appends_what_is_missing(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    store, rules = seeded_warehouse(spark, tables_dir), upkeep.TextRules.of(spark, tables_dir)
    lines, apps = load(spark, tables_dir, "dump_records"), load(spark, tables_dir, "apps")
    before = store.read("reviews")
    result = upkeep.update(store, lines, apps, rules)
    rows = result.appended.orderBy("review_id").collect()
    want = expected_rows(spark, tables_dir)
    assert [(r.review_id, r.bank_id, r.review_text, r.rating, r.review_date, r.source) for r in rows] == want and want
    assert all(r.sentiment_label == label(r.sentiment_score) for r in rows)
    assert result.counts.first().appended_count == len(rows)
    assert store.read("reviews").exceptAll(before).exceptAll(result.appended).count() == 0
    assert store.read("reviews").count() == before.count() + len(rows)

    again = upkeep.update(store, lines, apps, rules)
    assert again.appended.count() == 0
    assert again.counts.first().stored_count == len(rows) + result.counts.first().stored_count
    assert again.skipped.count() == result.skipped.count()


def test_texts_that_are_missing_count_as_neutral(spark, small_dir):
    store = seeded_warehouse(spark, small_dir)
    row = store.read("reviews").limit(1).withColumns(
        {"review_text": F.lit(None).cast("string"), "identified_theme": F.lit(None).cast("string"), "bank_id": F.lit(None).cast("long")})
    store.save({"reviews": row})
    got = upkeep.backfill(store, upkeep.TextRules.of(spark, small_dir))[0].first()
    assert (got.sentiment_label, got.sentiment_score, got.identified_theme) == ("neutral", 0.0, "General")
