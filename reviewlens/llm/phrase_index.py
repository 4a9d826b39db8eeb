"""A positional inverted index of a corpus, and phrase searches in it.

The index is a table cut into segments of about a million words. For each term
of a segment it holds the ascending word positions; one more row per segment
lists its documents with their word counts. A search reads the postings of the
searched terms only, takes each phrase's rarest term in a segment as anchor,
and intersects the other terms' positions, shifted by their place in the
phrase, one after another.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.sizing import broadcast_if_small
from reviewlens.llm.words import LETTERS_DIGITS, scan, slices
from reviewlens.plans.common import materialize

SEGMENT_WORDS = 1 << 20
PHRASES_AT_ONCE = 100_000
_ANCHORS = 1 << 22


def build_index(docs: DataFrame) -> DataFrame:
    """Postings of ``docs(doc_id, text)``, stored in the shared work folder.

    Columns ``segment, term, positions`` and, in the one row of a segment with
    a null term, ``doc_ids`` beside the word counts in ``positions``. Between
    two documents one position stays free, so no phrase runs across them. A
    null text counts as empty.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def segment(number: int, parts: list) -> pa.RecordBatch:
        hashes = np.concatenate([p[0] for p in parts])
        counts = np.concatenate([p[1] for p in parts])
        ids = pa.concat_arrays([p[2] for p in parts])
        places = (np.arange(len(hashes)) + np.repeat(np.arange(len(counts)), counts)).astype(np.int32)
        order = np.argsort(hashes, kind="stable")
        hashes, places = hashes[order], places[order]
        first = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1]))) if len(hashes) else np.zeros(0, int)
        terms = pa.concat_arrays([pa.array(hashes[first].view(np.int64)), pa.nulls(1, pa.int64())])
        offsets = np.concatenate((first, [len(places), len(places) + len(counts)])).astype(np.int32)
        positions = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate((places, counts.astype(np.int32)))))
        no_ids = np.zeros(len(first) + 2, np.int32)
        no_ids[-1] = len(ids)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(terms), number)), terms, positions, pa.ListArray.from_arrays(pa.array(no_ids), ids)],
            names=["segment", "term", "positions", "doc_ids"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, parts, held = TaskContext.get().partitionId() << 32, [], 0
        for batch in slices(batches):
            words = scan(batch.column("text"), LETTERS_DIGITS)
            parts.append((words.hashes, np.diff(words.bounds), batch.column("doc_id")))
            held += len(words.hashes) + batch.num_rows
            if held >= SEGMENT_WORDS:
                yield segment(number, parts)
                number, parts, held = number + 1, [], 0
        if parts:
            yield segment(number, parts)

    return materialize(docs.sparkSession, docs.select("doc_id", "text").mapInArrow(
        run, f"segment long, term long, positions array<int>, doc_ids array<{id_type}>"), "postings")


def documents_of(index: DataFrame) -> DataFrame:
    """``doc_id, n_words`` of every indexed document."""
    return (index.where("term is null").select(F.explode(F.arrays_zip("doc_ids", "positions")).alias("d"))
            .select(F.col("d.doc_ids").alias("doc_id"), F.col("d.positions").cast("long").alias("n_words")))


def windows(items: DataFrame, size: int = 13) -> DataFrame:
    """Distinct runs of ``size`` words of ``items(item_id, text)``: ``item_id, terms``.

    An item of fewer words is one run; one without words has none.
    """
    id_type = items.schema["item_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = scan(batch.column("text"), LETTERS_DIGITS)
            owner, terms = [], []
            for k, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
                for start in range(a, max(b - size, a) + 1 if b > a else a):
                    owner.append(k)
                    terms.append(words.hashes[start:min(start + size, b)].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("item_id").take(pa.array(owner, pa.int64())), pa.array(terms, pa.list_(pa.int64()))],
                names=["item_id", "terms"])

    return items.select("item_id", "text").mapInArrow(run, f"item_id {id_type}, terms array<long>").distinct()


class _Postings:
    """The searched terms of one segment: sorted terms, their positions, the documents' bounds."""

    def __init__(self, table: pa.Table) -> None:
        table = table.combine_chunks()
        terms, lists = table.column("term").combine_chunks(), table.column("positions").combine_chunks()
        offsets, values = lists.offsets.to_numpy(), lists.values.to_numpy()
        directory = int(np.flatnonzero(terms.is_null().to_numpy(zero_copy_only=False))[0])
        counts = values[offsets[directory]:offsets[directory + 1]].astype(np.int64)
        self.doc_ids = table.column("doc_ids").combine_chunks()[directory].values
        self.starts = np.concatenate(([0], np.cumsum(counts + 1)))
        keep = np.delete(np.arange(len(terms)), directory)
        hashes = terms.fill_null(0).to_numpy()[keep].view(np.uint64)
        order = keep[np.argsort(hashes)]
        self.terms = np.sort(hashes)
        self.lists = [values[offsets[i]:offsets[i + 1]] for i in order]
        self.sizes = np.array([len(x) for x in self.lists], np.int64)
        self.at = np.full(self.starts[-1] + 1, -1, np.int32)
        for k, places in enumerate(self.lists):
            self.at[places] = k


def _phrases_in(found: _Postings, terms: np.ndarray, lengths: np.ndarray, reach: int | None) -> tuple:
    """Phrase numbers with the first and last position (exclusive) of each occurrence."""
    size = terms.shape[1]
    inside = np.arange(size) < lengths[:, None]
    if not len(found.terms):
        return (np.zeros(0, np.int64),) * 3
    at = np.minimum(np.searchsorted(found.terms, terms), len(found.terms) - 1)
    whole = ((found.terms[at] == terms) | ~inside).all(1)
    numbers, at = np.flatnonzero(whole), at[whole]
    often = np.where(inside[whole], found.sizes[at], np.iinfo(np.int64).max)
    ranks = np.argsort(often, axis=1, kind="stable")
    lengths, rarest = lengths[whole], often.min(1, initial=np.iinfo(np.int64).max)
    out, low = [], 0
    while low < len(numbers):
        high = max(low + 1, low + int(np.searchsorted(np.cumsum(rarest[low:]), _ANCHORS, "right")))
        phrase = np.repeat(np.arange(low, high), rarest[low:high])
        place = np.concatenate([found.lists[at[k, ranks[k, 0]]] for k in range(low, high)]).astype(np.int64)
        start, end = place - ranks[phrase, 0], None
        if reach is not None:
            start, end = place.copy(), place + 1
        for k in range(1, size):
            offset = ranks[phrase, k]
            beyond = k >= lengths[phrase]
            if reach is None:
                spot = np.clip(start + offset, 0, len(found.at) - 1)
                keep = beyond | (found.at[spot] == at[phrase, offset])
                phrase, start = phrase[keep], start[keep]
                continue
            own = np.searchsorted(found.starts, place, "right")
            near = np.array([_nearest(found.lists[at[p, o]], x, low_, high_) for p, o, x, low_, high_ in zip(
                phrase, offset, place, found.starts[own - 1], found.starts[own])], np.int64)
            keep = beyond | ((near >= 0) & (np.abs(near - place) <= reach))
            start = np.where(beyond, start, np.minimum(start, near))[keep]
            end = np.where(beyond, end, np.maximum(end, near + 1))[keep]
            phrase, place = phrase[keep], place[keep]
        good = start >= 0
        phrase, start = phrase[good], start[good]
        out.append((numbers[phrase], start, start + lengths[phrase] if end is None else end[good]))
        low = high
    return tuple(np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, np.int64),) * 3


def _nearest(places: np.ndarray, x: int, low: int, high: int) -> int:
    """The position nearest to ``x`` within ``low..high``, -1 if there is none."""
    k = int(np.searchsorted(places, x))
    return min((int(p) for p in places[max(k - 1, 0):k + 1] if low <= p < high), key=lambda p: abs(p - x), default=-1)


def search(index: DataFrame, phrases: DataFrame, reach: int | None = None) -> DataFrame:
    """Where the phrases of ``phrases(item_id, terms)`` occur in the indexed texts.

    Returns ``doc_id, item_id, start_word, end_word`` (end exclusive), with
    overlapping occurrences of one item in one document merged. By default an
    occurrence is the exact run of words. With ``reach``, it is a proximity
    match: every word of the phrase lies at most ``reach`` words from an
    occurrence of its rarest word, in any order. Phrases are searched in
    blocks of about 100,000, each against all postings.
    """
    spark = index.sparkSession
    phrases = materialize(spark, phrases, "phrases")
    id_type = phrases.schema["item_id"].dataType.simpleString()
    doc_type = index.schema["doc_ids"].dataType.elementType.simpleString()
    blocks = max(1, -(-phrases.count() // PHRASES_AT_ONCE))
    found = []
    for block in range(blocks):
        part = phrases.where(F.pmod(F.xxhash64("terms"), F.lit(blocks)) == block)
        words = part.select(F.explode("terms").alias("term")).distinct()
        postings = index.where("term is not null").join(broadcast_if_small(words), "term", "left_semi")
        needed = postings.select("segment", "term", "positions", "doc_ids").unionByName(
            index.where("term is null").select("segment", "term", "positions", "doc_ids"))
        found.append(needed.groupBy("segment").applyInArrow(
            _matcher(spark.sparkContext.broadcast(part.toArrow()), reach),
            f"doc_id {doc_type}, item_id {id_type}, start_word long, end_word long"))
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def _matcher(shared, reach: int | None) -> Callable[[pa.Table], pa.Table]:
    def run(table: pa.Table) -> pa.Table:
        phrases = shared.value.combine_chunks()
        lists, items = phrases.column("terms").combine_chunks(), phrases.column("item_id").combine_chunks()
        postings = _Postings(table)
        item_numbers = items.dictionary_encode(null_encoding="encode") if len(items) else None
        lengths = np.diff(lists.offsets.to_numpy()) if len(lists) else np.zeros(0, np.int64)
        terms = np.zeros((len(lists), int(lengths.max(initial=1))), np.uint64)
        terms[np.arange(terms.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
        number, start, end = _phrases_in(postings, terms, lengths, reach)
        item = item_numbers.indices.to_numpy()[number] if len(number) else number
        doc = np.searchsorted(postings.starts, start, "right") - 1
        order = np.lexsort((end, start, item, doc))
        doc, item, start, end = doc[order], item[order], start[order], end[order]
        group = np.concatenate(([True], (doc[1:] != doc[:-1]) | (item[1:] != item[:-1]))) if len(doc) else np.zeros(0, bool)
        far = np.maximum.accumulate(end + np.cumsum(group) * (1 << 40)) if len(doc) else end
        new = group.copy()
        new[1:] |= start[1:] + np.cumsum(group)[1:] * (1 << 40) > far[:-1]
        first = np.flatnonzero(new)
        last = np.concatenate((first[1:], [len(doc)])) - 1 if len(first) else first
        base = postings.starts[doc[first]]
        ends = far[last] - np.cumsum(group)[last] * (1 << 40) if len(first) else first
        ids = item_numbers.dictionary.take(pa.array(item[first])) if len(first) else items.slice(0, 0)
        return pa.table({"doc_id": postings.doc_ids.take(pa.array(doc[first], pa.int64())), "item_id": ids,
                         "start_word": pa.array(start[first] - base, pa.int64()),
                         "end_word": pa.array(ends - base, pa.int64())})

    return run


def contamination(docs: DataFrame, items: DataFrame, window: int = 13) -> DataFrame:
    """How much of each document occurs in benchmark items.

    Returns ``doc_id, n_words, n_hit, n_items, item_ids, contaminated``. A
    document word is hit inside any occurrence of ``window`` consecutive words
    of an item, or of a shorter item as a whole. ``item_ids`` are the items
    with such an occurrence, sorted as strings. A document is contaminated
    when at least a twentieth of its words are hit. Null and empty texts have
    no words and are clean.
    """
    index = build_index(docs)
    matches = materialize(docs.sparkSession, search(index, windows(items, window)), "matches")
    before = "max(end_word) over (partition by doc_id order by start_word, end_word rows between unbounded preceding and 1 preceding)"
    fresh = F.expr(f"greatest(end_word - greatest(start_word, coalesce({before}, 0L)), 0L)")
    hit = matches.withColumn("fresh", fresh).groupBy("doc_id").agg(
        F.sum("fresh").alias("n_hit"), F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    return (documents_of(index).join(hit, "doc_id", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))
            .withColumn("n_items", F.size("item_ids").cast("long"))
            .withColumn("contaminated", F.expr("n_hit > 0 and 20 * n_hit >= n_words")))
