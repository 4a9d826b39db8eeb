"""Whitened embeddings: leading principal components with unit variance.

Components are rounded to whole 64ths, so equal vectors are equal exactly and
sums over them have no rounding. Spark adds up the centred covariance of the
distinct vectors. That matrix is as small as a vector is long, squared: its
leading eigenvectors are found on the driver and broadcast for the projection.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.vectors import as_matrix, whole_vectors
from reviewlens.plans.common import materialize

STEPS = 64
OFFSET = 1_000_000
NEAR = 1e-3  # eigenvalues this close together, in parts of the largest, share a cluster


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of ``q.T @ matrix @ q``, and ``q``, by Householder reflections."""
    a, q = matrix.astype(float).copy(), np.eye(len(matrix))
    for k in range(len(a) - 2):
        mirror = a[k + 1:, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        length = np.linalg.norm(mirror)
        if length:
            mirror /= length
            a[k + 1:] -= 2 * np.outer(mirror, mirror @ a[k + 1:])
            a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ mirror, mirror)
            q[:, k + 1:] -= 2 * np.outer(q[:, k + 1:] @ mirror, mirror)
    return np.diag(a).copy(), np.diag(a, -1).copy(), q


def _below(diagonal: np.ndarray, beside: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie below each bound: negative pivots of the shifted matrix."""
    tiny = np.finfo(float).tiny / np.finfo(float).eps
    pivot, count = np.ones(len(bounds)), np.zeros(len(bounds), int)
    for value, square in zip(diagonal, np.concatenate([[0.0], beside ** 2])):
        pivot = value - bounds - square / pivot
        pivot[np.abs(pivot) < tiny] = -tiny
        count += pivot < 0
    return count


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues of a tridiagonal matrix, falling, by bisection."""
    reach = np.abs(np.concatenate([[0.0], beside])) + np.abs(np.concatenate([beside, [0.0]]))
    rank = len(diagonal) - 1 - np.arange(k)
    low, high = np.full(k, (diagonal - reach).min()), np.full(k, (diagonal + reach).max())
    finest = 2 * np.finfo(float).eps * max(-low[0], high[0])
    while np.any(high - low > finest):
        middle = (low + high) / 2
        over = _below(diagonal, beside, middle) > rank
        low, high = np.where(over, low, middle), np.where(over, middle, high)
    return (low + high) / 2


def _solved(matrix: np.ndarray, right: np.ndarray, step: float) -> np.ndarray:
    """Solve a system that is nearly singular by design; one exactly so is moved by ``step``."""
    try:
        return np.linalg.solve(matrix, right)
    except np.linalg.LinAlgError:
        return _solved(matrix - step * np.eye(len(matrix)), right, 2 * step)


def leading_components(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns.

    Each vector comes from inverse iteration on the tridiagonal form. Vectors of
    eigenvalues that lie close together are kept at right angles to each other.
    """
    diagonal, beside, q = tridiagonal(matrix)
    values = leading_eigenvalues(diagonal, beside, k)
    scale = np.abs(values).max()
    form = np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1)
    random, found, first = np.random.default_rng(len(matrix)), np.zeros((len(matrix), k)), 0
    for i, value in enumerate(values):
        if i and values[i - 1] - value > NEAR * scale:
            first = i
        shifted = form - (value + np.finfo(float).eps * scale * (1 + i - first)) * np.eye(len(form))
        vector, cluster = random.standard_normal(len(form)), found[:, first:i]
        for _ in range(5):
            for _ in range(2):
                vector -= cluster @ (cluster.T @ vector)
            vector = _solved(shifted, vector / np.linalg.norm(vector), np.finfo(float).eps * scale)
        for _ in range(2):
            vector -= cluster @ (cluster.T @ vector)
            vector /= np.linalg.norm(vector)
        found[:, i] = vector
    return values, q @ found


class Centre:
    """Exact mean of whole-number vectors: ``sums / n``, kept as quotient and remainder."""

    def __init__(self, n: int, sums: list[int]):
        self.n = n
        self.whole, self.rest = (np.array(part) for part in zip(*(divmod(s, n) for s in sums)))

    def away(self, x: np.ndarray) -> np.ndarray:
        """``x - sums / n``; the large whole parts cancel before anything is rounded."""
        return (x - self.whole) - self.rest / self.n

    def deviation(self, x: np.ndarray) -> pa.Array:
        """Exact sum over each row of ``(n * x - sums) ** 2``, as decimals of 38 digits."""
        near = x - self.whole
        if float(self.n) ** 2 * (float(np.abs(near).max(initial=0)) + 1) ** 2 * x.shape[1] < 2 ** 62:
            return pa.array(((near * self.n - self.rest) ** 2).sum(1)).cast(pa.decimal128(38, 0))
        exact = ((near.astype(object) * self.n - self.rest.astype(object)) ** 2).sum(1)
        return pa.array([Decimal(int(total)) for total in exact], pa.decimal128(38, 0))


def _added_up(rows: DataFrame, terms: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum of ``terms(matrix)``, a small matrix, over all batches of ``x``.

    Each task sends its own sum once; the places of the matrix are added in parallel.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = terms(as_matrix(batch.column("x")))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total.tolist())],
                                             names=["line", "numbers"])

    parts = rows.mapInArrow(run, f"line long, numbers array<{kind}>")
    sums = (parts.select("line", F.posexplode("numbers").alias("place", "number")).groupBy("line", "place")
            .agg(F.sum("number").alias("number")).orderBy("line", "place").toArrow())
    lines = max(sums.column("line").to_pylist(), default=-1) + 1
    return sums.column("number").to_numpy().reshape(lines, -1)


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Project ``vectors(vec_id, embedding)`` on their leading principal components, each scaled to unit variance.

    Every component ``c`` of a vector becomes ``x = floor(64 * c) + 1000000``.
    Mean and covariance are those of the distinct ``x`` vectors, so copies have
    no weight. Returns one row per vector and component: ``vec_id, component``
    (from 1, by falling variance), ``n`` (distinct vectors), ``deviation`` (the
    exact sum of ``(n * x - sums) ** 2``), ``whitened``, ``explained`` (the
    component's share of all variance) and ``identity_error`` (the largest
    distance of the whitened covariance from the identity matrix, measured over
    the distinct vectors).

    ``whole_vectors`` says which rows count. Directions without variance cannot
    be scaled and have no rows, so a table that is empty or holds copies of one
    vector only gives no rows. A repeated ``vec_id`` gives rows for each of its
    vectors. The driver holds one matrix of a vector's length squared.
    """
    spark, id_type = vectors.sparkSession, vectors.schema["vec_id"].dataType.simpleString()
    steps = F.transform("embedding", lambda c: F.floor(c * F.lit(float(STEPS))) + F.lit(OFFSET))
    rows = whole_vectors(vectors, "vec_id").select("vec_id", steps.alias("x"))
    fit = materialize(spark, rows.select("x").distinct(), "distinct-vectors")
    n = fit.count()
    schema = (f"vec_id {id_type}, component int, n long, deviation decimal(38,0), whitened double, explained double, "
              "identity_error double")
    if not n:
        return spark.createDataFrame([], schema)

    centre = Centre(n, _added_up(fit, lambda x: x.sum(0, keepdims=True), "long")[0].tolist())
    covariance = _added_up(fit, lambda x: centre.away(x).T @ centre.away(x), "double") / n
    if not covariance.any():
        return spark.createDataFrame([], schema)
    values, axes = leading_components(covariance, min(components, len(covariance)))
    real = values > values[0] * len(covariance) * np.finfo(float).eps
    scaled = axes[:, real] / np.sqrt(values[real])
    explained = (values[real] / np.trace(covariance)).tolist()
    identity = _added_up(fit, lambda x: (w := centre.away(x) @ scaled).T @ w, "double") / n
    error = float(np.abs(identity - np.eye(len(identity))).max())
    shared = spark.sparkContext.broadcast((centre, scaled))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre, scaled = shared.value
        for batch in batches:
            if batch.num_rows:
                x = as_matrix(batch.column("x"))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), centre.deviation(x), pa.array((centre.away(x) @ scaled).tolist())],
                    names=["vec_id", "deviation", "places"])

    placed = rows.mapInArrow(project, f"vec_id {id_type}, deviation decimal(38,0), places array<double>")
    return placed.select("vec_id", "deviation", F.posexplode("places").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.element_at(F.array(*map(F.lit, explained)), F.col("place") + 1).alias("explained"),
        F.lit(error).alias("identity_error"))
