"""Labels learnt from stars and topics learnt from words, on built reviews and on the test tables."""

from __future__ import annotations

import random

import pytest

from reviewlens.operators import learned_sentiment


def test_labels_come_from_reviews_with_other_texts(spark):
    # Each text is made up and occurs with one label only, so a model that saw it would know it.
    rows = [(f"word{i}", "positive" if i % 2 else "negative") for i in range(60) for _ in range(5)]
    judged = learned_sentiment.judge_unseen(spark.createDataFrame(rows, "review string, star_label string"))
    found = {}
    for r in judged.collect():
        found.setdefault(r.review, set()).add(r.predicted_label)
    assert len(found) == 60 and all(len(labels) == 1 for labels in found.values())
    right = sum(next(iter(found[text])) == label for text, label in set(rows))
    assert right <= 45


def test_words_of_any_script_and_odd_tables(spark):
    words = {"positive": "ጥሩ በጣም", "neutral": "moyen", "negative": "መጥፎ ስራ"}
    rows = [(f"{text} {i}", label) for label, text in words.items() for i in range(30)] + [("", "positive"), ("?!", "positive")]
    judged = learned_sentiment.judge_unseen(spark.createDataFrame(rows, "review string, star_label string"))
    assert judged.count() == len(rows)
    assert judged.where("predicted_label is null or (length(review) > 2 and predicted_label != star_label)").count() == 0
    one = spark.createDataFrame([("only", "negative")], "review string, star_label string")
    assert learned_sentiment.judge_unseen(one).first().predicted_label == "neutral"
    assert learned_sentiment.judge_unseen(one.limit(0)).count() == 0
