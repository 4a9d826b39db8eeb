"""Each stage of the corpus pipeline on made-up documents: null, empty, repeated, very long and harmful ones."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from reviewlens.plans.common import load

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def texts(spark, small_dir):
    """Texts by id; the words come from a range of their own, so nothing else is alike."""
    rng = random.Random(3)
    some = lambda n: " ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(n))
    item = max((r.text for r in load(spark, small_dir, "benchmark").collect()), key=len)
    copied, long = some(80), some(60_000)
    return {1: None, 2: "", 3: " \n", 4: copied, 5: copied, 6: copied + " end", 7: long, 8: long, 9: some(50),
            10: f"{some(10)} {item} {some(10)}", 11: f"{some(20)} mail someone@example.org or +251 911 000 000 {some(20)}",
            12: None, 13: ""}


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The documents with columns that the operators use names of."""
    rows = [(i, t, "en", 0, "a", "b", 1) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long, spans string, "
                                       "redacted_spans string, key int").repartition(3)


def run(spark, docs, small_dir, name):
    out = STAGES[name](spark, docs, small_dir)
    assert out.columns == docs.columns
    assert STAGES[name](spark, docs.limit(0), small_dir).count() == 0
    rows = out.collect()
    assert len({r.doc_id for r in rows}) == len(rows)
    return {r.doc_id: r.text for r in rows}


def test_harmless_documents_stay(spark, docs, texts, small_dir):
    assert run(spark, docs, small_dir, "toxicity") == texts


def test_toxic_documents_go(spark, data_dir):
    documents, labels = load(spark, data_dir, "documents"), load(spark, data_dir, "labels")
    kept = STAGES["toxicity"](spark, documents, data_dir)
    toxic, harmless = (documents.join(labels.where(f"toxic = {flag}"), "doc_id", "left_semi") for flag in (1, 0))
    assert kept.join(toxic, "doc_id", "left_semi").count() <= toxic.count() / 3
    assert kept.join(harmless, "doc_id", "left_semi").count() >= 0.99 * harmless.count()


def test_one_document_of_each_group_stays(spark, docs, texts, small_dir):
    assert run(spark, docs, small_dir, "near duplicates") == {i: t for i, t in texts.items() if i not in (5, 6, 8)}


def test_documents_with_benchmark_items_go(spark, docs, texts, small_dir):
    assert run(spark, docs, small_dir, "benchmark decontamination") == {i: t for i, t in texts.items() if i != 10}


def test_personal_data_is_replaced(spark, docs, texts, small_dir):
    got = run(spark, docs, small_dir, "personal data")
    clean = texts[11].replace("someone@example.org", "[email]").replace("+251 911 000 000", "[phone]")
    assert got == {**texts, 11: clean}


def test_every_document_is_packed(spark, docs, texts, small_dir):
    rows = STAGES["packing"](spark, docs, small_dir).collect()
    length = {}
    for r in rows:
        length[r.doc_id] = length.get(r.doc_id, 0) + r.length
    assert length == {r.doc_id: r.doc_tokens for r in rows} and length.keys() == texts.keys()
    assert all(length[i] == 1 for i in (1, 2, 3, 12, 13))
    assert STAGES["packing"](spark, docs.limit(0), small_dir).count() == 0
