"""Links and groups of nearly equal embeddings, against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from reviewlens.llm.embedding_duplicates import embedding_duplicates


def brute_force(rows):
    """``{vec_id: (links, component)}`` over all pairs of equal label."""
    links, first = {i: 0 for i, _, _ in rows}, {i: i for i, _, _ in rows}
    usable = [(i, np.array(v), label) for i, v, label in rows if v and label is not None and None not in v
              and np.isfinite(v).all() and any(v)]
    pairs = [(i, j) for k, (i, v, x) in enumerate(usable) for j, w, y in usable[k + 1:]
             if x == y and len(v) == len(w) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.98]
    for i, j in pairs:
        links[i] += 1
        links[j] += 1
    changed = True
    while changed:
        changed = False
        for i, j in pairs:
            if first[i] != first[j]:
                first[i] = first[j] = min(first[i], first[j])
                changed = True
    return {i: (links[i], first[i]) for i in links}


def clustered(n, size=24):
    """Made-up vectors: single ones, chains of slowly turning ones and clusters of near and exact copies."""
    random = np.random.default_rng(7)
    centres = random.standard_normal((12, size))
    rows = []
    for i in range(n):
        kind, centre = i % 4, centres[i % 12]
        if kind == 0:
            v = random.standard_normal(size)
        elif kind == 1:
            v = centre + 0.02 * i / n * size * np.roll(centre, 1)
        elif kind == 2:
            v = centre + random.choice([0.05, 0.1, 0.15]) * random.standard_normal(size)
        else:
            v = centre
        rows.append((i, v.tolist(), f"label {i % 12 // 6}"))
    return rows


@pytest.mark.parametrize("block", [8192, 60])
def test_same_links_and_groups_as_all_pairs(spark, block):
    rows = clustered(600)
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string").repartition(5)
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_duplicates(vectors, block=block).collect()}
    assert got == brute_force(rows)


def test_odd_vectors_link_with_nothing(spark):
    odd = [None, [], [0.0, 0.0], [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0], [1.0]]
    rows = ([(i, [1.0, 2.0], 1) for i in range(3)] + [(3, [2.0, 4.0], 1), (4, [1.0, 2.0], 2), (5, [1.0, 2.0], None)]
            + [(10 + i, v, 1) for i, v in enumerate(odd)])
    vectors = spark.createDataFrame([(*r, "x", 0) for r in rows],
                                    "vec_id long, embedding array<double>, label int, id string, copies int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_duplicates(vectors).collect()}
    assert got == {i: (3, 0, i == 0) if i < 4 else (0, i, True) for i, _, _ in rows}
    assert embedding_duplicates(vectors.limit(0)).collect() == []
