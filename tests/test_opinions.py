"""Idioms, sentiment per release, and themes by sentence."""

from __future__ import annotations

import pytest

from reviewlens.operators import opinions, sentiment
from reviewlens.plans import cleaning, opinions as jobs, warehouse
from reviewlens.sources import csv_io
from reviewlens.sources.warehouse import Warehouse


def test_idioms_count_as_one_word(spark):
    lexicon = spark.createDataFrame([("good", 2.0), ("bad", -2.0), ("waste", -1.0)], "token string, valence double")
    modifiers = spark.createDataFrame([("not", "negation")], "token string, kind string")
    idioms = spark.createDataFrame([("not bad", 2.0), ("good for nothing", -2.0), ("nothing good", 3.0)],
                                   "phrase string, valence double")
    texts = ["Not bad!", "good for nothing good", "waste", None, "good for", "bad not bad"]
    rows = spark.createDataFrame(list(enumerate(texts)), "review_id long, review string")
    got = {r.review_id: r.sentiment_score for r in sentiment.add_sentiment(rows, lexicon, modifiers, idioms=idioms).collect()}
    score = lambda s: round(s / (s * s + 15) ** 0.5, 4)
    assert got == {0: score(2.292), 1: 0.0, 2: score(-1.0), 3: 0.0, 4: score(2.0), 5: 0.0}


def test_releases_cover_the_clean_reviews_with_a_version(spark, small_dir):
    rows = jobs.release_sentiment(spark, small_dir).collect()
    versions = spark.read.parquet(f"{small_dir}/store_dump.parquet").select("ingest_seq", "app_version")
    clean = cleaning.clean_reviews(spark, small_dir).join(versions, "ingest_seq").where("app_version is not null")
    assert sum(r.review_count for r in rows) == clean.count() > 0
    assert all(-1 <= r.mean_sentiment <= 1 for r in rows)


def test_themes_by_sentence(spark):
    taxonomy = spark.createDataFrame([("script", 1, "Access", "login"), ("script", 2, "Speed", "slow"),
                                      ("other", 1, "Speed", "app")], "preset string, priority int, theme string, keyword string")
    reviews = spark.createDataFrame(
        [(1, "A", 5, "Login works. login v1.2 slow!! \nnothing"), (2, "A", 1, "Slow\r\n \nSLOW"), (3, "B", 3, ""),
         (4, "B", 3, None)], "review_id long, bank string, rating int, review string")
    found = opinions.theme_sentences(reviews, taxonomy)
    assert sorted((r.id.review_id, r.sentence, *r.themes) for r in found.collect()) == [
        (1, "Login works.", "Access"), (1, "login v1.2 slow!!", "Access", "Speed"), (2, "SLOW", "Speed"), (2, "Slow", "Speed")]
    scored = found.selectExpr("*", "if(sentence = 'Login works.', 0.5D, -0.1D) as sentiment_score")
    got = {r.theme: tuple(r)[2:] for r in opinions.drivers_and_pain_points(scored).collect()}
    assert got["Access"] == (2, 1, 5.0, pytest.approx(0.2), "driver")
    assert got["Speed"] == (3, 2, 3.0, pytest.approx(-0.1), "pain point")


def test_rebuild_takes_the_first_dataset_that_exists(spark, tmp_path):
    apps = spark.createDataFrame([("a", "A", 1)], "app_id string, bank string, source_rank int")
    clean = spark.createDataFrame([("fine", 5, None, "A", "s"), ("N/A", 9, None, "A", "s"), ("x", 1, None, "Z", "s")],
                                  "review string, rating int, date date, bank string, source string")
    first, second = str(tmp_path / "analysed"), str(tmp_path / "clean")
    store = Warehouse(spark, str(tmp_path / "warehouse"))
    csv_io.write_clean_csv(clean, second)
    loaded = warehouse.rebuild_from_first(store, apps, [first, second]).reviews.collect()
    assert {(r.review_text, r.rating) for r in loaded} == {("fine", 5), (None, 9)}
    assert sorted(r.review_id for r in loaded) == [1, 2]
    with pytest.raises(csv_io.NoDataFound):
        warehouse.rebuild_from_first(store, apps, [first, str(tmp_path / "none")])
    assert store.read("reviews").count() == 2
    analysed = clean.limit(1).selectExpr("7L as review_id", "*", "'positive' as sentiment_label",
                                         "0.5D as sentiment_score", "'General' as identified_theme")
    csv_io.write_analysis_csv(analysed, first)
    assert [r.sentiment_label for r in warehouse.rebuild_from_first(store, apps, [first, second]).reviews.collect()] == ["positive"]
