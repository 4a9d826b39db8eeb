"""Groups of nearly equal embeddings by counting collisions on projected lines.

Two vectors that point the same way lie close together on every line they are
projected on. Each line is sorted, and every vector opens a window around its
own place; pairs that meet in enough windows are measured. Window and count are
set so that a pair just alike enough is lost once in a million.

Only vectors of equal label meet. A label with more vectors than one task should
hold is first dealt into cells, several times over, so that alike vectors share
a cell at least once. A cell that is still too large, such as a cluster of near
copies, is split into chunks, and each two chunks meet in a task of their own.
Tasks return sums and the groups they found, never pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.sizing import broadcast_if_small
from reviewlens.llm.components import connected_components
from reviewlens.llm.vectors import as_matrix, whole_vectors
from reviewlens.plans.common import materialize

BLOCK = 8192
LINES = 16
WINDOW = 2.5      # half a window, in standard deviations of the distance on a line
LOST_PAIRS = 1e-6
LOST_CELLS = 1e-3
CELL_WIDTH = 5.0  # in the same unit


def _least_count(lost: float = LOST_PAIRS) -> int:
    """The highest number of windows that pairs just alike enough miss no more often than ``lost``."""
    inside, total = math.erf(WINDOW / math.sqrt(2)), 0.0
    for count in range(LINES + 1):
        total += math.comb(LINES, count) * inside ** count * (1 - inside) ** (LINES - count)
        if total > lost:
            return count
    return LINES


def _same_cell(width: float) -> float:
    """Chance that two places share a cell of ``width`` standard deviations of their distance."""
    return math.erf(width / math.sqrt(2)) - math.sqrt(2 / math.pi) / width * (1 - math.exp(-width ** 2 / 2))


def _lines(size: int, count: int, seed: int) -> np.ndarray:
    return np.random.default_rng([size, seed]).standard_normal((size, count))


def cells(units: np.ndarray, depth: int, reach: float) -> np.ndarray:
    """Numbers of the cells each unit vector lies in, one per dealing; ``depth`` lines make a cell."""
    if depth == 0:
        return np.zeros((len(units), 1), np.int64)
    deals = math.ceil(math.log(LOST_CELLS) / math.log(1 - _same_cell(CELL_WIDTH) ** depth))
    random = np.random.default_rng([depth, units.shape[1]])
    width = CELL_WIDTH * reach
    shift, mix = random.uniform(0, width, deals * depth), random.integers(1, 2 ** 62, deals * depth) | 1
    places = np.floor((units @ _lines(units.shape[1], deals * depth, depth) + shift) / width).astype(np.int64)
    return (places * mix).reshape(len(units), deals, depth).sum(2)


def link(units: np.ndarray, copies: np.ndarray, chunk: np.ndarray | None, dealt: np.ndarray, deal: int,
         cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Number of vectors linked with each of ``units``, and the first one of its group.

    Where ``chunk`` is given, only pairs of different chunks count. Pairs that
    shared a cell in an earlier dealing are left to it.
    """
    reach, least = math.sqrt(2 - 2 * cosine), _least_count()
    places = (units @ _lines(units.shape[1], LINES, 0)).T
    order = np.argsort(places, axis=1)
    windows = [(row, np.searchsorted(line[row], line - WINDOW * reach),
                np.searchsorted(line[row], line + WINDOW * reach, "right")) for row, line in zip(order, places)]
    links, group = np.zeros(len(units), np.int64), np.arange(len(units))
    for i in range(len(units)):
        times = np.bincount(np.concatenate([row[low[i]:high[i]] for row, low, high in windows]), minlength=len(units))
        near = i + 1 + np.flatnonzero(times[i + 1:] >= least)
        near = near[units[near] @ units[i] >= cosine]
        if chunk is not None:
            near = near[chunk[near] != chunk[i]]
        if deal:
            near = near[(dealt[near, :deal] != dealt[i, :deal]).all(1)]
        if len(near):
            links[i] += copies[near].sum()
            links[near] += copies[i]
            groups = np.unique(np.append(group[near], group[i]))
            if len(groups) > 1:
                group[np.isin(group, groups)] = groups[0]
    return links, group


def embedding_duplicates(vectors: DataFrame, cosine: float = 0.98, block: int = BLOCK) -> DataFrame:
    """Link ``vectors(vec_id, embedding, label)`` of equal label whose cosine is at least ``cosine``.

    Returns one row per vector: ``vec_id, n_links`` (other vectors linked with
    it directly), ``component_id`` (the smallest ``vec_id`` reachable over
    links, its own included) and ``kept`` (whether that is its own).

    Equal vectors are compared once and count as often as they occur, and so
    does a repeated row. Vectors without a label, vectors of zeros and those that
    ``whole_vectors`` leaves out link with nothing. ``block`` bounds the
    vectors that one task compares.
    """
    spark, id_type = vectors.sparkSession, vectors.schema["vec_id"].dataType.simpleString()
    label_type = vectors.schema["label"].dataType.simpleString()
    reach, far = math.sqrt(2 - 2 * cosine), math.sqrt(2)
    usable = whole_vectors(vectors.where("label is not null"), "vec_id", "label").where(
        F.exists("embedding", lambda x: x != 0))
    distinct = materialize(spark, usable.groupBy("label", "embedding").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")), "distinct-embeddings")

    # So many lines that a cell of vectors without any likeness holds about one block.
    share = -math.log(_same_cell(CELL_WIDTH * reach / far))
    depth = F.greatest(F.lit(0), F.ceil(F.log(F.count("*") / F.lit(float(block))) / F.lit(share))).cast("int")
    depths = broadcast_if_small(distinct.groupBy("label").agg(depth.alias("depth")))

    def deal(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            matrix, depths = as_matrix(batch.column("embedding")), batch.column("depth").to_numpy()
            matrix = matrix / np.abs(matrix).max(1, keepdims=True)
            units = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
            for depth in np.unique(depths):
                rows = np.flatnonzero(depths == depth)
                part = batch.select(["label", "id", "copies"]).take(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(units[rows].tolist(), pa.list_(pa.float64())),
                     pa.array(cells(units[rows], int(depth), reach).tolist(), pa.list_(pa.int64()))],
                    names=["label", "id", "copies", "unit", "cells"])

    dealt = distinct.join(depths, "label").mapInArrow(
        deal, f"label {label_type}, id {id_type}, copies long, unit array<double>, cells array<long>")
    placed = dealt.select("*", F.posexplode("cells").alias("deal", "cell"))
    cell = ["label", "deal", "cell"]
    full = placed.groupBy(*cell).count().where(F.col("count") > block).select(
        *cell, F.ceil(F.col("count") / block).cast("int").alias("chunks"))
    chunks = F.coalesce("chunks", F.lit(1))
    other = F.explode(F.sequence(F.lit(0), chunks - 1)).alias("other")
    met = (placed.join(broadcast_if_small(full), cell, "left")
           .withColumn("chunk", F.pmod(F.xxhash64("id"), chunks).cast("int")).select("*", other)
           .withColumns({"low": F.least("chunk", "other"), "high": F.greatest("chunk", "other")}))

    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table, (_, deal, _, low, high) = table.sort_by("id"), key
        column = lambda name: table.column(name).combine_chunks()
        links, group = link(as_matrix(column("unit")), column("copies").to_numpy(),
                            None if low == high else column("chunk").to_numpy(), as_matrix(column("cells")),
                            deal.as_py(), cosine)
        ids = column("id")
        return pa.table({"id": ids, "links": links, "first": ids.take(pa.array(group))})

    found = materialize(spark, met.groupBy(*cell, "low", "high").applyInArrow(
        compare, f"id {id_type}, links long, first {id_type}").where("links > 0 or id != first"), "embedding-links")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(spark, found.select(F.col("id").alias("a"), F.col("first").alias("b")))
    known = (distinct.where("copies > 1").select("id", "copies").join(counts, "id", "full")
             .join(groups.withColumnRenamed("node", "id"), "id", "left"))
    members = usable.join(distinct.where("copies > 1").drop("copies"), ["label", "embedding"]).groupBy("vec_id").agg(
        F.min("id").alias("id"))
    first = F.coalesce("component", "id")
    return (vectors.select("vec_id").join(members, "vec_id", "left").withColumn("id", F.coalesce("id", "vec_id"))
            .join(known, "id", "left").select(
                "vec_id", (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                first.alias("component_id"), (F.col("vec_id") == first).alias("kept")))
