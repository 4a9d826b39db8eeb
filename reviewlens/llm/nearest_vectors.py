"""Nearest vectors by collision counting over query-centred hash windows.

Every vector is projected onto random lines; each line keeps its vectors sorted
by their place on it. A query opens a window around its own place on each line.
Vectors that fall into enough of the windows are measured exactly. While fewer
than ``k`` of them lie within the current radius, the windows widen, which
merges hash buckets without hashing anew.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.plans.common import materialize

BLOCK = 8192
QUERIES_AT_ONCE = 4096
LINES = 64
# A vector within the radius falls into a window with probability 0.77, one at
# 1.5 times the radius with 0.58; between them lies the share of windows asked for.
WIDTH = 2.415
SHARE = 0.66
GROWTH = 1.25


def _lines(size: int) -> np.ndarray:
    return np.random.default_rng(size).standard_normal((size, LINES))


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding`` of the vectors that can be compared.

    Vectors that are null, empty or all zeros, or hold a null or non-finite
    component, take no part.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.col("embedding").isNotNull()).where(finite & F.exists("embedding", lambda x: x != 0))


def build_index(vectors: DataFrame) -> DataFrame:
    """Blocks of at most 8,192 vectors of one length, each with its sorted lines; every vector is in one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("embedding")
            offsets, values = lists.offsets.to_numpy(), lists.values.to_numpy()
            sizes, ids = np.diff(offsets), batch.column("vec_id")
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                for low in range(0, len(rows), BLOCK):
                    part = rows[low:low + BLOCK]
                    matrix = values[offsets[part][:, None] + np.arange(size)]
                    places = (matrix @ _lines(int(size))).T
                    order = np.argsort(places, axis=1).astype(np.int32)
                    blobs = [matrix, np.take_along_axis(places, order, 1), order]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([ids.take(pa.array(part)).to_pylist()], pa.list_(ids.type)), pa.array([size], pa.int32()),
                         *(pa.array([x.tobytes()], pa.binary()) for x in blobs)],
                        names=["ids", "size", "vectors", "places", "order"])

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    return materialize(vectors.sparkSession, usable(vectors).mapInArrow(
        run, f"ids array<{id_type}>, size int, vectors binary, places binary, order binary"), "vector-index")


def _nearest(vectors: np.ndarray, places: np.ndarray, order: np.ndarray, query: np.ndarray, own: int,
             k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a block found for one query, and their distances; ``own`` is left out."""
    centre = query @ _lines_of(len(query))
    spread = np.median(np.abs(places - centre[:, None]))
    radius, known = 0.4 * spread if spread else 1.0, np.full(len(vectors), np.inf)
    measured = np.zeros(len(vectors), bool)
    if own >= 0:
        measured[own] = True
    while True:
        half = WIDTH * radius / 2
        windows = [row[np.searchsorted(line, c - half):np.searchsorted(line, c + half, "right")]
                   for row, line, c in zip(order, places, centre)]
        times = np.bincount(np.concatenate(windows), minlength=len(vectors))
        new = np.flatnonzero((times >= SHARE * LINES) & ~measured)
        known[new] = np.sqrt(((vectors[new] - query) ** 2).sum(1))
        measured[new] = True
        if np.count_nonzero(known <= radius) >= k or measured.all():
            found = np.flatnonzero(np.isfinite(known))
            return found, known[found]
        radius *= GROWTH


_CACHED: dict[int, np.ndarray] = {}


def _lines_of(size: int) -> np.ndarray:
    if size not in _CACHED:
        _CACHED[size] = _lines(size)
    return _CACHED[size]


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest of ``vectors`` found for each of ``queries``, itself left out.

    Both have ``vec_id`` and ``embedding``. Returns ``query_id, rank, vec_id,
    score``: Euclidean distance in double precision, nearest first, ties to the
    smaller id; all candidates where there are fewer than ``k``. Vectors are
    compared with vectors of the same length; see ``usable`` for those left
    out. Queries are taken in blocks of about 4,096, each against every block
    of the index.
    """
    spark = vectors.sparkSession
    index, asked = build_index(vectors), materialize(spark, usable(queries), "vector-queries")
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    blocks, out = max(1, -(-asked.count() // QUERIES_AT_ONCE)), None
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        shared = spark.sparkContext.broadcast(
            [(i, np.array(v)) for i, v in zip(part.column("vec_id").to_pylist(), part.column("embedding").to_pylist())])

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    n, size = len(row["ids"]), row["size"]
                    matrix = np.frombuffer(row["vectors"]).reshape(n, size)
                    places = np.frombuffer(row["places"]).reshape(LINES, n)
                    order = np.frombuffer(row["order"], np.int32).reshape(LINES, n)
                    number, found = {x: i for i, x in enumerate(row["ids"])}, []
                    for query, vector in shared.value:
                        if len(vector) == size:
                            near, score = _nearest(matrix, places, order, vector, number.get(query, -1), k)
                            limit = np.partition(score, k - 1)[k - 1] if len(score) > k else np.inf
                            close = sorted((s, row["ids"][i]) for s, i in zip(score[score <= limit], near[score <= limit]))
                            found += [(query, i, s) for s, i in close[:k]]
                    ids = batch.schema.field("ids").type.value_type
                    columns = list(zip(*found)) or [[], [], []]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(columns[0], ids), pa.array(columns[1], ids), pa.array(columns[2], pa.float64())],
                        names=["query_id", "vec_id", "score"])

        found = index.mapInArrow(run, f"query_id {id_type}, vec_id {id_type}, score double")
        out = found if out is None else out.unionByName(found)
    nearest_first = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (out.withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
