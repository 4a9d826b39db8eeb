"""Shared passages planted in random texts, and chains against an exhaustive search."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from reviewlens.llm.shared_passages import GAP_COST, best_chains, equal_share, shared_passages


def exhaustive(points):
    """Best chain score over all matches, by comparing every pair."""
    points, best = sorted(points), {}
    for i, (x, y) in enumerate(points):
        best[i] = 1 + max([0.0, *(best[j] - GAP_COST * (x - a + y - b - 2) for j, (a, b) in enumerate(points[:i]) if a < x and b < y)])
    return max(best.values())


def test_best_chain_equals_exhaustive_search():
    rng = random.Random(8)
    for _ in range(300):
        x = rng.sample(range(40), 15)
        y = [v if rng.random() < 0.6 else rng.randrange(40) for v in x]
        points = list(dict(zip(y, x)).items())
        y, x = map(np.array, zip(*points))
        chain = best_chains(x, y)[0]
        a, b = x[chain], y[chain]
        assert (np.diff(a) > 0).all() and (np.diff(b) > 0).all()
        assert np.isclose(len(chain) - GAP_COST * ((np.diff(a) - 1).sum() + (np.diff(b) - 1).sum()), exhaustive(list(zip(x, y))))


def test_planted_passages_are_found_and_clean_documents_are_not(spark):
    """Random texts; a passage of 60 words is put into some, unchanged or with two words replaced."""
    rng = random.Random(9)
    word = lambda: f"w{rng.randrange(5000)}"
    passage, rows = [word() for _ in range(60)], [(-1, None), (-2, ""), (-3, "a b c"), (-4, "x " * 50_000)]
    for i in range(200):
        text = [word() for _ in range(rng.randrange(20, 300))]
        if i % 4 == 0:
            part = list(passage)
            if i % 8 == 0:
                part[20], part[45] = "new", "other"
            at = rng.randrange(len(text))
            text[at:at] = part
        rows.append((i, " ".join(text)))
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, key int").repartition(4)
    found = shared_passages(docs).collect()
    assert {r.doc_id for r in found} == set(range(0, 200, 4))
    assert all(32 <= r.end_word - r.start_word <= 62 for r in found)
    assert shared_passages(docs.limit(0)).collect() == []


def test_two_passages_are_found_whatever_lies_between_them(spark):
    """Two exact passages of 60 or 200 words with 20 to 400 other words between them in one or both documents."""
    rng = random.Random(10)
    some = lambda n: [f"w{rng.randrange(50_000)}" for _ in range(n)]
    rows, want = [], {}
    for size in (60, 200):
        for gap in (20, 60, 120, 200, 400):
            for other_gap in (0, gap):
                one, two, start = some(size), some(size), some(30)
                rows.append((len(rows), " ".join(start + one + some(gap) + two + some(30))))
                rows.append((len(rows), " ".join(some(50) + one + some(other_gap) + two)))
                want[len(rows) - 2] = [*range(39, 21 + size), *range(39 + size + gap, 21 + 2 * size + gap)]
    found = shared_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    for i, places in want.items():
        assert set(places) <= {p for r in found if r.doc_id == i for p in range(r.start_word, r.end_word)}


def test_a_passage_of_lines_that_are_frequent_elsewhere_is_found(spark):
    """Documents 50 and 60 share four lines; each line also stands alone in documents before and after them."""
    rng = random.Random(11)
    some = lambda n: " ".join(f"w{rng.randrange(50_000)}" for _ in range(n))
    lines = [some(20) for _ in range(4)]
    rows = [(i, " ".join([some(40), *lines, some(40)])) for i in (50, 60)]
    rows += [(i + k, " ".join([some(30), line, some(30)])) for i in (0, 10, 90) for k, line in enumerate(lines)]
    found = shared_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert {(r.doc_id, r.other_id) for r in found} == {(50, 60), (60, 50)}
    assert all(set(range(49, 111)) <= {p for r in found if r.doc_id == i for p in range(r.start_word, r.end_word)} for i in (50, 60))


def test_every_copy_of_a_passage_within_a_document_is_found(spark):
    """One document holds a passage twice; another holds its lines apart before the passage itself."""
    rng = random.Random(12)
    some = lambda n: " ".join(f"w{rng.randrange(50_000)}" for _ in range(n))
    lines = [some(20) for _ in range(4)]
    passage = " ".join(lines)
    rows = [(1, " ".join([some(30), passage, some(100), passage])),
            (2, " ".join([*(f"{line} {some(60)}" for line in lines), passage]))]
    found = shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    places = {i: {p for r in found if r.doc_id == i for p in range(r.start_word, r.end_word)} for i in (1, 2)}
    assert {*range(39, 101), *range(219, 281)} <= places[1] and set(range(329, 391)) <= places[2]


def edited(rng, passage, count):
    """The passage with ``count`` words replaced."""
    out = list(passage)
    for i in rng.sample(range(len(out)), count):
        out[i] = f"new{rng.randrange(99_999)}"
    return out


def test_edited_passages_are_found_although_their_lines_are_frequent_elsewhere(spark):
    """Sixty made-up pairs share 120 words with eight replaced; every line also stands alone in documents before and after."""
    rng = random.Random(15)
    some = lambda n: [f"w{rng.randrange(50_000)}" for _ in range(n)]
    rows = []
    for n in range(60):
        passage = some(120)
        rows += [(10_000 + 2 * n, " ".join(some(40) + passage)), (10_001 + 2 * n, " ".join(edited(rng, passage, 8) + some(40)))]
        for k in range(0, 120, 20):
            rows += [(at + 6 * n + k // 20, " ".join(some(40) + passage[k:k + 20] + some(40))) for at in (0, 50_000)]
    found = shared_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert all(r.other_id == r.doc_id ^ 1 for r in found)
    assert len({r.doc_id for r in found}) >= 0.95 * 120


def test_versions_are_compared_with_all_others_not_only_the_first_and_the_last(spark):
    """Ten made-up documents have the same start and end; only the two in the middle are alike in between."""
    rng = random.Random(16)
    some = lambda n: [f"w{rng.randrange(50_000)}" for _ in range(n)]
    rows, want = [], set()
    for n in range(0, 300, 10):
        start, middle, end = some(15), some(20), some(15)
        for k in range(10):
            between = middle if k == 4 else edited(rng, middle, 1) if k == 5 else some(20)
            rows.append((n + k, " ".join(some(30) + start + between + end + some(30))))
        want |= {(n + 4, n + 5), (n + 5, n + 4)}
    found = {(r.doc_id, r.other_id) for r in shared_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()}
    assert len(found & want) >= 0.9 * len(want)


def test_shares_of_equal_seeds_equal_a_plain_comparison():
    rng = random.Random(17)
    texts = [[rng.randrange(5) for _ in range(rng.randrange(2, 12))] for _ in range(40)]

    def plain(a, b):
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + (x == y))
        return best[-1][-1] / max(len(a), len(b))

    one, two = np.divmod(np.arange(1600), 40)
    codes = pa.array([np.array(t, "<u2").tobytes() for t in texts], pa.binary())
    assert np.allclose(equal_share(codes, one, two), [plain(texts[i], texts[j]) for i, j in zip(one, two)])


def test_repeated_and_empty_rows_share_nothing_with_themselves(spark):
    """Rows that repeat a number are one document; rows without a number or a text are left out."""
    rng = random.Random(18)
    text, other = (" ".join(f"w{rng.randrange(50_000)}" for _ in range(80)) for _ in range(2))
    rows = [(1, text), (1, text), (1, other), (2, f"and {text}"), (None, text), (4, None), (5, ""), (6, "x " * 3000)]
    found = shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.other_id, r.start_word - r.other_start, r.alike) for r in found) == [(1, 2, -1, 1.0), (2, 1, 1, 1.0)]
