"""Results that must not depend on how many rows there are or what the values look like."""

from __future__ import annotations

import pytest

from reviewlens.operators.ids import assign_dense_ids
from reviewlens.operators.reports import zero_filled_counts
from reviewlens.operators.warehouse import verify_avg_rating
from reviewlens.sources.dump_json import parse_lines


def test_mean_of_a_million_ratings_is_rounded_once(spark):
    banks = spark.createDataFrame([(1, "a")], "bank_id long, bank_name string")
    reviews = spark.range(1_000_001).selectExpr("1L as bank_id", "if(id < 5000, 4, 3) as rating")
    assert str(verify_avg_rating(banks, reviews).first().avg_rating) == "3.00"


def test_values_never_become_column_names(spark):
    rows = [("x", "positive"), ("x", "Positive"), ("y", "a.b"), ("y", "bank"), ("y", "bank"), (None, "z"), ("x", None)]
    got = zero_filled_counts(spark.createDataFrame(rows, "bank string, theme string"), "bank", "theme").collect()
    assert len(got) == 8 and {tuple(r) for r in got if r[2]} == {
        ("x", "positive", 1), ("x", "Positive", 1), ("y", "a.b", 1), ("y", "bank", 2)}


@pytest.mark.parametrize("rows_per_bucket", [1000, 2])
def test_null_keys_get_the_first_ids_at_every_size(spark, rows_per_bucket):
    rows = spark.createDataFrame([(3,), (None,), (1,), (2,), (5,)], "k long")
    got = assign_dense_ids(rows, "k", "id", rows_per_bucket=rows_per_bucket).orderBy("id").collect()
    assert [tuple(r) for r in got] == [(None, 1), (1, 2), (2, 3), (3, 4), (5, 5)]


def test_only_a_single_json_object_is_accepted(spark):
    """Corrupted lines here are made up for the test."""
    lines = ['{"reviewId":"a"}', ' {"reviewId":"a"} ', '{"reviewId":"a"} junk', '{"reviewId":"a"}{"reviewId":"b"}',
             '{"reviewId":"a"}]', '{"reviewId":"a"},{}', "[]", "null", ""]
    frame = spark.createDataFrame([("f", i, x) for i, x in enumerate(lines)], "file_name string, line_no long, payload string")
    got = parse_lines(frame.selectExpr("*", "timestamp'2026-01-01' as fetched_at")).orderBy("line_no").collect()
    assert [r._accepted for r in got] == [True, True] + [False] * 7
