"""Short codes for vectors: each part of a vector becomes its nearest codebook entry.

Components are whole 256ths, so few different numbers occur in one place of many
vectors. Vectors are stored in blocks that keep, for each place, the distinct
numbers and which of them each vector has. To measure a block, the squared
difference of every distinct number to every entry is worked out once; the
distance of a part is then looked up and added, place by place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.sizing import broadcast_if_small
from reviewlens.llm.vectors import as_matrix, whole_vectors
from reviewlens.plans.common import materialize

BLOCK = 8192
STEPS = 256
LARGEST = 2 ** 28  # squared differences of larger numbers could outgrow 64 bits


class PlaceDictionary:
    """The vectors of a block: per place the distinct numbers, and each vector's index among them."""

    def __init__(self, numbers: list[np.ndarray], indexes: np.ndarray):
        self.numbers, self.indexes = numbers, indexes

    @classmethod
    def of(cls, matrix: np.ndarray) -> PlaceDictionary:
        pairs = [np.unique(place, return_inverse=True) for place in matrix.T]
        return cls([numbers for numbers, _ in pairs], np.array([index for _, index in pairs], np.uint16))

    def matrix(self) -> np.ndarray:
        return np.array([numbers[index] for numbers, index in zip(self.numbers, self.indexes)]).T

    def nearest(self, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per vector and part, the nearest entry (the lowest if tied) and its squared distance.

        ``codebooks`` has the shape (parts, entries, places of a part).
        """
        parts, entries, width = codebooks.shape
        codes = np.zeros((self.indexes.shape[1], parts), np.int64)
        errors = np.zeros_like(codes)
        for part in range(parts):
            distance = np.zeros((len(codes), entries), np.int64)
            for place in range(width):
                numbers, index = self.numbers[part * width + place], self.indexes[part * width + place]
                distance += ((numbers[:, None] - codebooks[part, :, place]) ** 2)[index]
            codes[:, part] = distance.argmin(1)
            errors[:, part] = distance.min(1)
        return codes, errors


def _blocks(vectors: DataFrame, label_type: str) -> DataFrame:
    """Blocks of at most 8,192 vectors with their ids and labels."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for low in range(0, whole.num_rows, BLOCK):
                batch = whole.slice(low, BLOCK)
                block = PlaceDictionary.of(as_matrix(batch.column("numbers")))
                sizes = np.array([len(numbers) for numbers in block.numbers], np.int64)
                lists = [pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column(c))
                         for c in ("vec_id", "label")]
                blobs = [sizes, np.concatenate(block.numbers), block.indexes]
                yield pa.RecordBatch.from_arrays([*lists, *(pa.array([b.tobytes()], pa.binary()) for b in blobs)],
                                                 names=["vec_id", "label", "sizes", "numbers", "indexes"])

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    return materialize(vectors.sparkSession, vectors.mapInArrow(
        run, f"vec_id array<{id_type}>, label array<{label_type}>, sizes binary, numbers binary, indexes binary"),
        "coded-blocks")


def _read(row: dict) -> PlaceDictionary:
    sizes = np.frombuffer(row["sizes"], np.int64)
    numbers = np.split(np.frombuffer(row["numbers"], np.int64), np.cumsum(sizes)[:-1])
    return PlaceDictionary(numbers, np.frombuffer(row["indexes"], np.uint16).reshape(len(sizes), -1))


def _improved(spark: SparkSession, blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the rounded-down means of the parts nearest to them."""
    parts, entries, width = codebooks.shape
    shared = spark.sparkContext.broadcast(codebooks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, width + 1), np.int64)  # the last place counts
        for batch in batches:
            for row in batch.select(["sizes", "numbers", "indexes"]).to_pylist():
                block = _read(row)
                codes, _ = block.nearest(shared.value)
                matrix = block.matrix().reshape(len(codes), parts, width)
                for part in range(parts):
                    np.add.at(sums[part], codes[:, part], np.insert(matrix[:, part], width, 1, axis=1))
        flat = sums.reshape(parts * entries, width + 1)
        used = np.flatnonzero(flat[:, -1])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(flat[used].tolist(), pa.list_(pa.int64()))],
                                         names=["entry", "sums"])

    places = blocks.mapInArrow(run, "entry long, sums array<long>").select(
        "entry", F.posexplode("sums").alias("place", "s"))
    totals = places.groupBy("entry", "place").agg(F.sum("s").alias("s")).toArrow()  # at most as large as the codebooks
    sums = np.zeros((parts * entries, width + 1), np.int64)
    sums[totals.column("entry").to_numpy(), totals.column("place").to_numpy()] = totals.column("s").to_numpy()
    count = sums[:, -1:]
    means = sums[:, :-1] // np.maximum(count, 1)
    return np.where(count > 0, means, codebooks.reshape(means.shape)).reshape(codebooks.shape)


def compress_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> DataFrame:
    """Replace each part of ``vectors(vec_id, embedding, label)`` by the number of its nearest codebook entry.

    Component ``c`` counts as ``floor(256 * c)``. The codebook of each part
    starts as that part of the ``entries`` vectors with the smallest ids and
    moves to the means of its parts ``rounds`` times; entries that no part is
    nearest to stay. Returns ``vec_id, code`` (two hex digits per part),
    ``error`` (squared distances, summed over the parts), ``label_error``
    (errors summed over vectors of equal label, nulls together) and
    ``codebooks_sha256`` (of all entries' numbers, joined by commas).

    ``whole_vectors`` says which rows count; an empty table gives no rows, and
    a table of few rows a short codebook. A repeated id gives a row for each of
    its vectors. Vectors must divide into ``parts`` of equal length and have
    components below a million; others raise ``ValueError``.
    """
    if entries > 256:
        raise ValueError("a code has two hex digits, so a codebook has at most 256 entries")
    spark, label_type = vectors.sparkSession, vectors.schema["label"].dataType.simpleString()
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    numbers = F.transform("embedding", lambda c: F.floor(c * F.lit(float(STEPS))))
    whole = whole_vectors(vectors, "vec_id", "label").select("vec_id", "label", numbers.alias("numbers"))
    schema = f"vec_id {id_type}, code string, error long"
    first = whole.orderBy("vec_id", "numbers").limit(entries).select("numbers").toArrow()
    if not first.num_rows:
        return spark.createDataFrame([], f"{schema}, label_error long, codebooks_sha256 string")
    start = as_matrix(first.column("numbers").combine_chunks())
    if start.shape[1] % parts:
        raise ValueError(f"vectors of {start.shape[1]} components do not divide into {parts} equal parts")
    if whole.where(F.exists("numbers", lambda x: F.abs(x) >= LARGEST)).limit(1).count():
        raise ValueError(f"components must be smaller than {LARGEST // STEPS}")

    blocks = _blocks(whole, label_type)
    codebooks = start.reshape(len(start), parts, -1).transpose(1, 0, 2)
    for _ in range(rounds):
        codebooks = _improved(spark, blocks, codebooks)
    shared = spark.sparkContext.broadcast(codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, row in enumerate(batch.select(["sizes", "numbers", "indexes"]).to_pylist()):
                codes, errors = _read(row).nearest(shared.value)
                text = codes.astype(np.uint8).tobytes().hex()
                digits = 2 * codes.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id")[i].values, batch.column("label")[i].values,
                     pa.array([text[k:k + digits] for k in range(0, len(text), digits)]), pa.array(errors.sum(1))],
                    names=["vec_id", "label", "code", "error"])

    coded = materialize(spark, blocks.mapInArrow(
        encode, f"vec_id {id_type}, label {label_type}, code string, error long"), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("group")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.join(broadcast_if_small(by_label), F.col("label").eqNullSafe(F.col("group"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
