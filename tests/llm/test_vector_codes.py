"""Vector codes against a plain calculation in whole numbers."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from reviewlens.llm.vector_codes import compress_vectors


def brute_force(rows, parts, entries=64, rounds=2):
    """``{vec_id: (code, error, label_error)}`` and the digest of the codebooks."""
    kept = sorted((i, [math.floor(256 * c) for c in v], label) for i, v, label in rows
                  if v and all(c is not None and math.isfinite(c) for c in v))
    width = len(kept[0][1]) // parts
    cut = {i: [v[p * width:(p + 1) * width] for p in range(parts)] for i, v, _ in kept}
    books = [[cut[i][p] for i, _, _ in kept[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            mine = {}
            for i in cut:
                mine.setdefault(nearest(cut[i][p], books[p])[1], []).append(cut[i][p])
            books[p] = [[sum(c) // len(c) for c in zip(*mine[k])] if k in mine else entry
                        for k, entry in enumerate(books[p])]
    found = {i: [nearest(cut[i][p], books[p]) for p in range(parts)] for i in cut}
    errors, by_label = {i: sum(d for d, _ in f) for i, f in found.items()}, {}
    for i, _, label in kept:
        by_label[label] = by_label.get(label, 0) + errors[i]
    digest = hashlib.sha256(",".join(str(c) for book in books for entry in book for c in entry).encode()).hexdigest()
    return {i: ("".join(f"{k:02x}" for _, k in found[i]), errors[i], by_label[label]) for i, _, label in kept}, digest


def test_same_codes_as_a_plain_calculation(spark):
    random = np.random.default_rng(5)
    rows = [(i, (random.standard_normal(32) * random.choice([0.01, 0.2, 3])).tolist(), None if i % 5 == 0 else i % 3)
            for i in range(400)]
    rows += [(1000 + i, rows[i % 2][1], 1) for i in range(100)]  # copies
    rows += [(-1, None, 1), (-2, [None] * 32, 1), (-3, [float("nan")] * 32, 1), (-4, [], 1), (-5, [1.0], 1)]
    vectors = spark.createDataFrame([(*r, "x") for r in rows],
                                    "vec_id long, embedding array<double>, label int, code string").repartition(4)
    want, digest = brute_force([r for r in rows if r[0] != -5], 16)
    got = compress_vectors(vectors).collect()
    assert {r.vec_id: (r.code, r.error, r.label_error) for r in got} == want
    assert len(got) == len(want) and {r.codebooks_sha256 for r in got} == {digest}


def test_small_and_unsuitable_tables(spark):
    vectors = spark.createDataFrame([(7, [0.5, -0.001], "a"), (8, [0.5, -0.001], None)],
                                    "vec_id long, embedding array<float>, label string")
    got = {r.vec_id: (r.code, r.error, r.label_error) for r in compress_vectors(vectors, parts=2).collect()}
    assert got == {7: ("0000", 0, 0), 8: ("0000", 0, 0)}
    assert compress_vectors(vectors.limit(0)).collect() == []
    with pytest.raises(ValueError, match="equal parts"):
        compress_vectors(vectors)
    with pytest.raises(ValueError, match="smaller"):
        compress_vectors(spark.createDataFrame([(1, [1e9, 1.0], "a")], vectors.schema), parts=2)
