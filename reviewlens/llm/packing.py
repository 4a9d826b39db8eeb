"""Pack tokenized documents into training sequences along a space-filling curve.

Words are hashed to a document vector, projected to four dimensions and placed
on a Hilbert curve. Documents sorted by their place on it have similar
neighbours, so the pieces that share a sequence are related.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from reviewlens.llm.words import NON_SPACE, Words, byte_set, scan, slices
from reviewlens.plans.common import materialize

DIMENSIONS, BITS = 4, 10
_KNOWN_WORDS = 1 << 21
_WORDS_AT_ONCE = 10_000


def hilbert_key(points: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of points with coordinates of ``bits`` bits.

    Follows the transposed form of the curve: undo the rotations from the
    highest bit down, Gray-encode, then interleave the bits.
    """
    x = points.astype(np.int64).T.copy()
    n = len(x)
    for level in range(bits - 1, 0, -1):
        high, low = 1 << level, (1 << level) - 1
        for i in range(n):
            swap = np.where(x[i] & high, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(x[i] & high, x[0] ^ low, x[0] ^ swap)
            x[i] = x[i] ^ swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, 0, -1):
        turn = np.where(x[n - 1] & (1 << level), turn ^ ((1 << level) - 1), turn)
    x ^= turn
    key = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for i in range(n):
            key = (key << 1) | ((x[i] >> level) & 1)
    return key


def curve_place(words: Words) -> np.ndarray:
    """Hilbert key of each text: signed sums of its hashed words over the square root of their number."""
    counts = np.diff(words.bounds)
    point = np.empty((len(counts), DIMENSIONS))
    for d in range(DIMENSIONS):
        signs = ((words.hashes >> np.uint64(11 * d + 7)) & np.uint64(1)).astype(np.int32) * 2 - 1
        total = np.concatenate(([0], np.cumsum(signs)))
        point[:, d] = (total[words.bounds[1:]] - total[words.bounds[:-1]]) / np.sqrt(np.maximum(counts, 1))
    cells = np.floor((np.tanh(point / 6) + 1) / 2 * (1 << BITS))
    return hilbert_key(np.clip(cells, 0, (1 << BITS) - 1), BITS)


class WordTokenizer:
    """Token ids of whole texts, each distinct word tokenized once per process.

    For tokenizers that ignore case and white space and never join characters
    across white space, nor a letter with a full stop or comma after it: there
    the ids of a text are those of its parts, one after another. Parts are
    known by a 64-bit hash; past about two million parts the memory starts anew.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Spark runs a process per core; threads of the tokenizer would only add memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.controls = [t.content for t in self.tokenizer.get_added_tokens_decoder().values() if t.special]
        self._forget()

    def _forget(self) -> None:
        self.words, self.first, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.pool = np.zeros(0, np.uint32)

    def _learn(self, words: Words, hashes: np.ndarray, where: np.ndarray) -> None:
        data = words.data.tobytes()
        texts = [data[a:b].decode() for a, b in zip(words.starts[where].tolist(), words.ends[where].tolist())]
        ids = [np.array(e.ids, np.uint32) for low in range(0, len(texts), _WORDS_AT_ONCE)
               for e in self.tokenizer.encode_batch_fast(texts[low:low + _WORDS_AT_ONCE], add_special_tokens=False)]
        size = np.array([len(x) for x in ids], np.int64)
        flat = np.concatenate(ids)
        first = len(self.pool) + np.cumsum(size) - size
        self.pool = np.concatenate((self.pool, flat))
        at = np.searchsorted(self.words, hashes)
        self.words, self.first, self.size = (np.insert(old, at, new) for old, new in (
            (self.words, hashes), (self.first, first), (self.size, size)))

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the texts' bounds in it."""
        distinct, where, back = np.unique(words.hashes, return_index=True, return_inverse=True)
        new = ~np.isin(distinct, self.words, assume_unique=True)
        if new.any():
            if len(self.words) + new.sum() > _KNOWN_WORDS:
                self._forget()
                new[:] = True
            self._learn(words, distinct[new], where[new])
        at = np.searchsorted(self.words, distinct)[back]
        size = self.size[at]
        ends = np.concatenate(([0], np.cumsum(size)))
        ids = self.pool[np.arange(ends[-1]) + np.repeat(self.first[at] - ends[:-1], size)]
        return ids, ends[words.bounds]


    def read_controls(self, texts: pa.Array, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize the texts that name a control token anew, so that the name becomes that token."""
        named = np.zeros(len(texts), bool)
        for control in self.controls:
            named |= pc.match_substring(texts, control).fill_null(False).to_numpy(zero_copy_only=False)
        if not named.any():
            return ids, bounds
        parts, self.tokenizer.encode_special_tokens = np.split(ids, bounds[1:-1]), False
        for row in np.flatnonzero(named):
            parts[row] = np.array(self.tokenizer.encode(texts[row].as_py(), add_special_tokens=False).ids, np.uint32)
        self.tokenizer.encode_special_tokens = True
        return np.concatenate(parts), np.concatenate(([0], np.cumsum([len(part) for part in parts])))


_LOADED: dict[int, WordTokenizer] = {}


def tokenized(docs: DataFrame, tokenizer_json: str, end_id: int, controls_as_text: bool = True) -> DataFrame:
    """``doc_id, place, ids``: curve place and token ids (little-endian 32-bit) with ``end_id`` last."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    stops = byte_set((0x2C, 0x2C), (0x2E, 0x2E))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = zlib.crc32(shared.value.encode())
        if name not in _LOADED:
            _LOADED[name] = WordTokenizer(shared.value)
        for batch in slices(batches):
            words = scan(batch.column("text"), NON_SPACE, stops)
            ids, bounds = _LOADED[name].encode(words)
            if not controls_as_text:
                ids, bounds = _LOADED[name].read_controls(batch.column("text"), ids, bounds)
            ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
            offsets = (4 * (bounds + np.arange(len(bounds)))).astype(np.int32)
            blobs = pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(curve_place(words)), blobs], names=["doc_id", "place", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, place long, ids binary")


def pack(docs: DataFrame, tokenizer_json: str, length: int = 4096, end_id: int = 2,
         controls_as_text: bool = True) -> DataFrame:
    """Cut tokenized documents into sequences of at most ``length`` tokens.

    ``docs`` has ``doc_id`` and ``text``; a null or empty text is its end token
    alone. Returns one row per piece: ``doc_id, start, length, ids_crc32,
    doc_tokens, sequence_id, offset, ids``. Documents follow each other along
    the curve, ties by ``doc_id``, and are cut where a sequence is full. What
    remains at the end of a range of the curve goes into sequences whose
    lengths are powers of two, so no sequence needs padding.

    A text may hold the name of one of the tokenizer's control tokens. By
    default that is text like any other and cannot end a document early; without
    ``controls_as_text`` it becomes the control token.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    stored = materialize(docs.sparkSession, tokenized(docs, tokenizer_json, end_id, controls_as_text), "tokens")
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = stored.repartitionByRange(ranges, "place", "doc_id").sortWithinPartitions("place", "doc_id")
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]
    types = [None, pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, filled, waiting, id_type = TaskContext.get().partitionId() << 36, 0, [], None

        def cut(size: int) -> list:
            """The pieces of one sequence of ``size`` tokens, taken from what waits."""
            nonlocal sequence, filled
            rows, offset = [], 0
            while offset < size:
                doc, ids, start = waiting[0]
                part = ids[4 * start:4 * (start + size - offset)]
                n = len(part) // 4
                rows.append((doc, start, n, zlib.crc32(part), len(ids) // 4, sequence, offset, part))
                offset += n
                if 4 * (start + n) == len(ids):
                    waiting.pop(0)
                else:
                    waiting[0] = (doc, ids, start + n)
            sequence, filled = sequence + 1, filled - size
            return rows

        def table(rows: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(x, t or id_type) for x, t in zip(zip(*rows), types)], names=names)

        for batch in batches:
            id_type, rows = batch.schema.field("doc_id").type, []
            for doc, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids")):
                ids = ids.as_py()
                waiting.append((doc, ids, 0))
                filled += len(ids) // 4
                while filled >= length:
                    rows += cut(length)
                if len(rows) >= 500:
                    yield table(rows)
                    rows = []
            if rows:
                yield table(rows)
        rows = []
        while filled:
            rows += cut(1 << (filled.bit_length() - 1))
        if rows:
            yield table(rows)

    return ordered.select("doc_id", "ids").mapInArrow(
        run, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, "
             "sequence_id long, offset long, ids binary")
