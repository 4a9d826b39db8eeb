"""Near-duplicate documents by SuperMinHash signatures.

Each document is the set of its word shingles. In a SuperMinHash signature an
element takes a random permutation of the ranks 0..m-1 over the m places, plus
a random fraction, and each place keeps the smallest value. The ranks of one
element are correlated, which gives estimates of lower variance than
independent hashes, and once every place holds a rank below ``j`` no later
rank can change it, so long documents stop after a few ranks.

Bands of the signature propose links, full shingle sets confirm them, and
connected components give the groups.

A large group of loose copies shares bands all over while many of its pairs
fall short of the similarity. Such documents are described by what sets them
apart from one reference document, which rules out most pairs unseen.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.llm.components import contract
from reviewlens.llm.words import NON_SPACE, mix, scan, shingles, slices
from reviewlens.plans.common import materialize

BANDS, ROWS = 48, 5
_ELEMENTS = 1 << 17


def super_minhash(values: np.ndarray, bounds: np.ndarray, places: int) -> np.ndarray:
    """Signatures (one row per set) of the sets ``values[bounds[i]:bounds[i + 1]]``.

    All elements take their rank ``j`` together; a set drops out as soon as
    each of its places holds a value of a lower rank. An empty set keeps the
    largest value in every place.
    """
    n_sets = len(bounds) - 1
    best = np.full(n_sets * places, np.iinfo(np.uint64).max, np.uint64)
    sets = np.repeat(np.arange(n_sets), np.diff(bounds))
    for low in range(0, len(values), _ELEMENTS):
        element, owner = values[low:low + _ELEMENTS], sets[low:low + _ELEMENTS]
        order = np.broadcast_to(np.arange(places, dtype=np.uint16), (len(element), places)).copy()
        for j in range(places):
            draw = mix(element + np.uint64((2 * j + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
            other = j + ((draw >> np.uint64(40)) % np.uint64(places - j)).astype(np.int64)
            row = np.arange(len(element))
            place = order[row, other]
            order[row, other] = order[:, j]
            value = (np.uint64(j) << np.uint64(40)) | (mix(draw) >> np.uint64(24))
            np.minimum.at(best, owner * places + place, value)
            first = owner[0]
            worst = best[first * places:(owner[-1] + 1) * places].reshape(-1, places).max(1)
            going = (worst >> np.uint64(40))[owner - first] > j
            if not going.any():
                break
            if going.sum() < 0.7 * len(going):
                element, owner, order = element[going], owner[going], order[going]
    return best.reshape(n_sets, places)


def _sets(batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of each text, and the texts' bounds."""
    values, bounds = shingles(scan(batch.column("text"), NON_SPACE), size)
    own = [np.unique(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    return np.concatenate([*own, np.zeros(0, np.uint64)]), np.concatenate(([0], np.cumsum([len(x) for x in own])))


def signatures(docs: DataFrame, size: int, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """``doc_id, n_shingles, content, bands`` of ``docs(doc_id, text)``.

    ``content`` is a digest of the whole shingle set; ``bands`` has one hash
    per band of the signature. Both are null where a text has no words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values, bounds = _sets(batch, size)
            signature = super_minhash(values, bounds, bands * rows).reshape(-1, bands, rows)
            key = np.broadcast_to(np.arange(bands, dtype=np.uint64), signature.shape[:2]).copy()
            for k in range(rows):
                key = mix(key * np.uint64(31) + signature[:, :, k])
            counts = np.diff(bounds)
            full = counts > 0
            digests = [hashlib.blake2b(values[a:b].tobytes(), digest_size=16).digest() if b > a else None
                       for a, b in zip(bounds[:-1], bounds[1:])]
            offsets = np.concatenate(([0], np.cumsum(np.where(full, bands, 0)))).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(key[full].reshape(-1).view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts), pa.array(digests, pa.binary()), lists],
                names=["doc_id", "n_shingles", "content", "bands"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_shingles long, content binary, bands array<long>")


def _shingle_sets(docs: DataFrame, size: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values, bounds = _sets(batch, size)
            own = pa.array([values[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), own], names=["doc_id", "own"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, own binary")


def _compared(sets: DataFrame, pairs: DataFrame, outside: bool = False) -> DataFrame:
    """Full comparison of the shingle sets of the documents ``a`` and ``b`` of each pair.

    Adds the set sizes ``n_a, n_b`` and the number of shingles in ``common``;
    with ``outside``, also the list of shingles of ``a`` that ``b`` lacks.
    """
    kind = sets.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, common, rest = ([], []), [], []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = np.concatenate((x, y))
                both.sort(kind="stable")
                common.append(int(np.count_nonzero(both[1:] == both[:-1])))
                sizes[0].append(len(x))
                sizes[1].append(len(y))
                if outside:
                    rest.append(np.setdiff1d(x, y, assume_unique=True).view(np.int64))
            columns = [batch.column("a"), batch.column("b"), *(pa.array(v, pa.int64()) for v in (*sizes, common))]
            names = ["a", "b", "n_a", "n_b", "common"]
            if outside:
                columns.append(pa.array(rest, pa.list_(pa.int64())))
                names.append("outside")
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("own").alias("x")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("own").alias("y")), "b")
            .select("a", "b", "x", "y").mapInArrow(
                run, f"a {kind}, b {kind}, n_a long, n_b long, common long" + ", outside array<long>" * outside))


def _links(sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are at least ``percent`` per cent alike."""
    links = _compared(sets, pairs).where(f"100 * common >= {percent} * (n_a + n_b - common)")
    return materialize(sets.sparkSession, links.select("a", "b"), "confirmed")


def _pairs(some: DataFrame, rows: DataFrame, on: list[str], condition: str) -> DataFrame:
    """Pairs ``(a, b)`` of a row of ``some`` and one of ``rows`` that agree in ``on`` and lie in different groups.

    ``some`` are the rows of ``rows`` whose ``first`` is set; two of them make one pair.
    """
    met = some.alias("l").join(rows.alias("r"), on).where(
        "l.component != r.component and (not r.first or l.doc_id < r.doc_id)").where(condition)
    return met.select(F.expr("least(l.doc_id, r.doc_id)").alias("a"), F.expr("greatest(l.doc_id, r.doc_id)").alias("b"))


def _open_pairs(sets: DataFrame, members: DataFrame, centres: DataFrame, groups: DataFrame,
                percent: int) -> DataFrame:
    """Pairs of documents in different groups that can still be alike.

    Each document that shares three buckets or more with other groups is
    compared with a reference, the centre that meets most documents. What two
    documents have in common lies inside their reference or outside it. Inside,
    it is no more than either has in common with the reference; where that is
    enough for a link, shared buckets pair them. Any other link needs common
    shingles outside the reference, so these few, rarest first, pair the rest.
    Documents with different references are paired by shared buckets alone.
    """
    spark = sets.sparkSession
    placed = members.join(groups, "doc_id", "left").select(
        "key", "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component"))
    split = placed.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y")
    mixed = materialize(spark, placed.join(split, "key", "left_semi"), "open-buckets")
    often = mixed.groupBy("doc_id").agg(F.count("*").alias("times")).where("times > 2")
    mixed = mixed.join(often, "doc_id", "left_semi")

    nearest = mixed.join(centres, "key").groupBy("doc_id").agg(
        F.max(F.struct("met", "centre")).alias("c")).select("doc_id", F.col("c.centre").alias("near"))
    nearest = materialize(spark, nearest, "references")
    further = nearest.select(F.col("doc_id").alias("near"), F.col("near").alias("far"))
    chosen = nearest.join(further, "near", "left").select(
        F.col("doc_id").alias("a"), F.coalesce("far", "near").alias("b"))
    known = materialize(spark, _compared(sets, chosen, outside=True).select(
        F.col("a").alias("doc_id"), F.col("b").alias("reference"), "common", "outside"), "differences")

    centre_of = centres.select("key", F.col("centre").alias("doc_id")).join(groups, "doc_id", "left").join(
        known.select("doc_id", "reference"), "doc_id", "left").select(
        "key", F.coalesce("component", "doc_id").alias("main"), F.coalesce("reference", "doc_id").alias("usual"))
    rows = materialize(spark, mixed.join(known.drop("outside"), "doc_id").join(centre_of, "key"), "open-documents")
    inside = rows.where(f"100 * common >= {percent} * n_shingles").withColumn("first", F.expr("component != main"))
    enough = f"least(l.common, r.common) * {100 + percent} >= {percent} * (l.n_shingles + r.n_shingles)"
    apart = rows.withColumn("first", F.expr("reference != usual"))
    sizes = (f"100 * least(l.n_shingles, r.n_shingles) >= {percent} * greatest(l.n_shingles, r.n_shingles)")
    by_bucket = _often(_pairs(inside.where("first"), inside, ["key", "reference"], enough).unionByName(
        _pairs(apart.where("first"), apart, ["key"], f"l.reference != r.reference and {sizes}")))

    main = groups.select(F.col("doc_id").alias("reference"), F.col("component").alias("main"))
    one = rows.select("doc_id", "n_shingles", "component").distinct()
    extra = known.join(one, "doc_id").join(main, "reference", "left").select(
        "doc_id", "reference", "n_shingles", "component",
        F.expr("component != coalesce(main, reference)").alias("first"),
        F.expr(f"size(outside) + 1 - greatest(1, ({percent} * n_shingles + 99) div 100 - common)").alias("needed"),
        F.explode("outside").alias("shingle"))
    extra = materialize(spark, extra, "outside-shingles")
    counts = extra.groupBy("reference", "shingle").agg(F.count("*").alias("n"))
    rare = extra.join(counts, ["reference", "shingle"]).withColumn(
        "place", F.row_number().over(Window.partitionBy("doc_id").orderBy("n", "shingle")))
    rare = materialize(spark, rare.where("place <= needed and n > 1"), "rare-shingles")
    by_shingle = _pairs(rare.where("first"), rare, ["reference", "shingle"], sizes)
    return by_bucket.unionByName(by_shingle).distinct()


def _often(pairs: DataFrame) -> DataFrame:
    """The distinct pairs ``(a, b)`` that met in three buckets or more."""
    return pairs.groupBy("a", "b").agg(F.count("*").alias("times")).where("times > 2").select("a", "b")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                    bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Group the documents whose shingle sets are at least ``percent`` per cent alike.

    Returns ``doc_id, n_shingles, component_id, kept``: the size of the
    document's shingle set, the smallest id reachable over links, and whether
    that is its own id. Words are runs of non-space characters with A-Z in
    lower case. A null, empty or blank text has no shingles and no links.
    ``docs`` needs a unique ``doc_id`` and ``text``; other columns are ignored.

    Documents with one and the same set are linked by its digest and stand in
    for each other, so thousands of copies cost one candidate. Two documents
    are compared when they share three of 48 bands of 5 places, which pairs 80
    per cent alike miss with a probability near 1e-6, and when their set sizes
    allow the similarity. The centre of a band's bucket is the member that
    meets most others over all its buckets. Each document is first compared
    with the centre it shares most buckets with. Among what then still lies in
    different groups, pairs that cannot be alike are ruled out by what both
    have in common with one reference document, which loses no link and keeps
    a large group of loose copies from producing all its pairs.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    signed = materialize(spark, signatures(docs, shingle_words, bands, rows), "signatures")
    whole = signed.where("n_shingles > 0")
    same = whole.groupBy("content").agg(F.min("doc_id").alias("first"))
    stands = whole.select("doc_id", "content").join(same, "content").select("doc_id", "first")
    keys = (whole.join(same.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
            .select("doc_id", "n_shingles", F.explode("bands").alias("key")))
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    members = materialize(spark, keys.join(shared, "key"), "buckets")
    met = members.groupBy("doc_id").agg(F.sum("n").alias("met"))
    centres = (members.join(met, "doc_id").groupBy("key")
               .agg(F.max(F.struct("met", "doc_id", "n_shingles")).alias("c"))
               .select("key", F.col("c.met").alias("met"), F.col("c.doc_id").alias("centre"),
                       F.col("c.n_shingles").alias("size")))
    centres = materialize(spark, centres, "centres")
    alike = "100 * least({0}, {1}) >= " + str(percent) + " * greatest({0}, {1})"
    stars = (members.join(centres.drop("met"), "key").where("doc_id != centre").where(alike.format("n_shingles", "size"))
             .groupBy("doc_id", "centre").agg(F.count("*").alias("times")).where("times > 2")
             .groupBy("doc_id").agg(F.max(F.struct("times", "centre")).alias("best")))
    stars = stars.select(F.least("doc_id", "best.centre").alias("a"), F.greatest("doc_id", "best.centre").alias("b"))
    often = members.groupBy("doc_id").agg(F.count("*").alias("times")).where("times > 2").select("doc_id")
    needed = often.unionByName(centres.select(F.col("centre").alias("doc_id")))
    sets = materialize(spark, _shingle_sets(docs.join(needed, "doc_id", "left_semi"), shingle_words), "shingle-sets")
    groups = contract(spark, _links(sets, stars.distinct(), percent))

    component = groups.select(F.col("a").alias("doc_id"), F.col("b").alias("component"))
    more = _links(sets, _open_pairs(sets, members, centres, component, percent), percent)
    if not more.isEmpty():
        groups = contract(spark, groups.unionByName(more))

    reached = stands.join(groups.select(F.col("a").alias("first"), F.col("b").alias("component")), "first", "left").select(
        "doc_id", F.coalesce("component", "first").alias("component_id"))
    return (signed.select("doc_id", "n_shingles").join(reached, "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("component_id") == F.col("doc_id")))
