"""Recall against brute force, ties, and vectors that take no part."""

from __future__ import annotations

import numpy as np

from reviewlens.llm.nearest_vectors import nearest_vectors


def brute_force(rows, query, k=10):
    q = dict(rows)[query]
    ranked = sorted((float(np.sqrt(((np.array(v) - np.array(q)) ** 2).sum())), i) for i, v in rows if i != query)
    return ranked[:k]


def test_recall_on_random_and_clustered_vectors(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((20, 32))
    data = np.concatenate((rng.standard_normal((1500, 32)), centres[rng.integers(0, 20, 1500)] + 0.3 * rng.standard_normal((1500, 32))))
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(data)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    got = {}
    for r in nearest_vectors(vectors, vectors.where("vec_id % 100 = 0")).collect():
        got.setdefault(r.query_id, {})[r.vec_id] = r.score
    right = 0
    for query in range(0, 3000, 100):
        want = brute_force(rows, query)
        right += sum(i in got[query] and abs(got[query][i] - s) < 1e-9 for s, i in want)
        assert len(got[query]) == 10
    assert right / 300 >= 0.95


def test_ties_and_odd_vectors(spark):
    same = [(i, [1.0, 2.0]) for i in range(300, 0, -1)]
    odd = [(-1, None), (-2, [0.0, 0.0]), (-3, [1.0, None]), (-4, [float("nan"), 1.0]), (-5, [float("inf"), 1.0]), (-6, []), (-7, [1.0])]
    vectors = spark.createDataFrame([(*r, "x") for r in same + odd], "vec_id long, embedding array<double>, score string")
    got = nearest_vectors(vectors, vectors.where("vec_id in (5, -1, -2, -3, -7)")).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(5, k + 1, i, 0.0) for k, i in enumerate([1, 2, 3, 4, 6, 7, 8, 9, 10, 11])]
    assert nearest_vectors(vectors.limit(0), vectors).collect() == []
