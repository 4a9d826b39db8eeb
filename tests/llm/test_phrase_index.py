"""Phrase searches and contamination against brute force. Benchmark items are made up for the test."""

from __future__ import annotations

import random
import re

from reviewlens.llm import phrase_index
from reviewlens.llm.phrase_index import build_index, contamination, search, windows


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, size=13):
    runs = {}
    for item, text in items:
        w = words_of(text)
        for k in range(max(1, len(w) - size + 1) if w else 0):
            runs.setdefault(tuple(w[k:k + size]), set()).add(str(item))
    out = {}
    for i, text in docs:
        w, hit, found = words_of(text), set(), set()
        for run, owners in runs.items():
            for k in range(len(w) - len(run) + 1):
                if tuple(w[k:k + len(run)]) == run:
                    hit.update(range(k, k + len(run)))
                    found |= owners
        out[i] = (len(w), len(hit), sorted(found), len(hit) > 0 and 20 * len(hit) >= len(w))
    return out


def made_up():
    rng = random.Random(3)
    vocabulary = [f"t{k}" for k in range(30)] + ["Élan", "x-y"]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(k, text(rng.choice([14, 20, 40]))) for k in range(12)] + [(50, "short item"), (51, ""), (52, None), (53, "Short, ITEM!")]
    docs = [(1, None), (2, ""), (3, "the short item"), (4, "short"), (5, "item")]
    for i in range(10, 60):
        w = text(rng.choice([5, 60, 500])).split()
        if i % 2:
            item = rng.choice(items[:12])[1].split()
            at, cut = rng.randrange(len(w)), rng.randrange(4)
            w[at:at] = item[cut:] + (item if i % 3 else [])
        docs.append((i, ", ".join(w)))
    return docs, items


def test_contamination_equals_brute_force(spark, monkeypatch):
    docs, items = made_up()
    frames = (spark.createDataFrame([(*d, "c") for d in docs], "doc_id long, text string, term string").repartition(3),
              spark.createDataFrame(items, "item_id long, text string"))
    want = brute_force(docs, items)
    for at_once in (100_000, 50):
        monkeypatch.setattr(phrase_index, "PHRASES_AT_ONCE", at_once)
        got = {r.doc_id: (r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in contamination(*frames).collect()}
        assert got == want


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r)[:3] for r in contamination(docs, items).collect()] == [(1, 2, 0)]
    assert contamination(docs.limit(0), items).collect() == []


def test_proximity_takes_words_in_any_order_within_reach(spark):
    docs = spark.createDataFrame([(1, "red x green y blue"), (2, "red " + "x " * 9 + "green blue"), (3, "green blue"), (4, "red")],
                                 "doc_id long, text string").coalesce(1)
    phrase = spark.createDataFrame([(7, "blue green red")], "item_id long, text string")
    got = search(build_index(docs), windows(phrase), reach=4).collect()
    assert [tuple(r) for r in got] == [(1, 7, 0, 5)]
