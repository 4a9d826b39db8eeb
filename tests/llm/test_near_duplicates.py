"""Near-duplicate groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from reviewlens.llm.components import connected_components
from reviewlens.llm.near_duplicates import near_duplicates, super_minhash
from reviewlens.llm.words import mix


def brute_force(rows, size, percent):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i), find(i) == i) for i in ids}


def made_up_documents():
    """Invented texts: copies, edited copies, chains of edits, blanks, one very long text."""
    rng = random.Random(5)
    words = [f"w{k}" for k in range(400)]
    rows = [(100, None), (101, ""), (102, " \t\n"), (103, "one"), (104, "One"), (105, "one two"), (106, "É"), (107, "é")]
    for base in range(12):
        text = [rng.choice(words) for _ in range(rng.choice([30, 80, 200]))]
        for copy in range(8):
            rows.append((1000 + 10 * base + copy, " ".join(text)))
            if copy % 2:
                text = list(text)
                text[rng.randrange(len(text))] = rng.choice(words)
    rows.append((5000, "long " + " ".join(rng.choice(words) for _ in range(150_000))))
    return rows


@pytest.mark.parametrize("size", [2, 5])
def test_groups_equal_brute_force(spark, size):
    rows = made_up_documents()
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, first string, key int")
    got = {r[0]: tuple(r)[1:] for r in near_duplicates(docs.repartition(5), size).collect()}
    assert got == brute_force(rows, size, 80)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(docs).collect() == []


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(1)
    shared = mix(rng.integers(0, 1 << 60, 300).astype(np.uint64))
    own = mix(rng.integers(0, 1 << 60, 200).astype(np.uint64))
    a, b = np.concatenate((shared, own[:100])), np.concatenate((shared, own[100:]))
    got = super_minhash(np.concatenate((a, b)), np.array([0, 400, 800]), 1000)
    assert abs((got[0] == got[1]).mean() - 0.6) < 0.05


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, k) for k in range(101, 160)] + [(7, 7)]
    got = dict(connected_components(spark, spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**{i: 1 for i in range(1, 41)}, **{k: 100 for k in range(100, 160)}}


def test_loose_copies_of_one_text(spark):
    """Made-up copies of one text with so many edits that a good part has no link, or one only to another loose copy."""
    rng = random.Random(8)
    words = [f"w{k}" for k in range(60)]
    base = [rng.choice(words) for _ in range(120)]
    rows = []
    for i in range(150):
        text = list(rows[-1][1].split()) if i % 10 == 9 else list(base)
        for _ in range(3 if i % 10 == 9 else rng.randrange(1, 16)):
            at = rng.randrange(len(text))
            text[at:at + rng.randrange(2)] = [rng.choice(words)] * rng.randrange(2)
        rows.append((i, " ".join(text)))
    wanted = brute_force(rows, 2, 80)
    assert 10 < len({group for _, group, _ in wanted.values()}) < 120
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r[0]: tuple(r)[1:] for r in near_duplicates(docs, 2).collect()} == wanted
