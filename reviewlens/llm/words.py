"""Words of many texts at once, as NumPy arrays over the texts' UTF-8 bytes.

Word rules here separate words by ASCII characters only, and every byte of a
multi-byte character is above ASCII, so words can be found on bytes. A word is
known by a 64-bit hash; work on words, windows and shingles is then array
arithmetic without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Working arrays take some twenty times the bytes of the texts at hand, in every Python worker.
PIECE = 1 << 18
SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """Table of 256 flags, set within the given inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


# Everything but space and the controls U+0009..U+000D.
NON_SPACE = ~byte_set((0x20, 0x20), (0x09, 0x0D))
# Digits, letters and everything above ASCII, after lower-casing.
LETTERS_DIGITS = byte_set((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and of its inverse."""
    inverse = pow(_BASE, -1, 1 << 64)
    out = []
    for base in (_BASE, inverse):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


class Words(NamedTuple):
    """Words of consecutive texts: those of text ``i`` are ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string array and the offsets of its texts (null: empty)."""
    wide = isinstance(texts, pa.LargeStringArray)
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32) if offsets else np.zeros(1, np.int64)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    if len(offsets) <= len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def scan(texts: pa.Array, inside: np.ndarray, split_before: np.ndarray | None = None) -> Words:
    """Find and hash the words of ``texts``, A-Z folded to lower case.

    ``inside`` flags the bytes of words. With ``split_before``, a flagged byte
    right after an ASCII letter starts a new word.
    """
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), none, none, data)
    flags = inside[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    if split_before is not None:
        cut[1:-1] |= split_before[data[1:]] & (data[:-1] >= 97) & (data[:-1] <= 122)
    before = np.concatenate(([False], flags[:-1])) & ~cut[:-1]
    after = np.concatenate((flags[1:], [False])) & ~cut[1:]
    starts, ends = np.flatnonzero(flags & ~before), np.flatnonzero(flags & ~after) + 1
    hashes = np.empty(len(starts), np.uint64)
    low = 0
    while low < len(starts):
        high = max(low + 1, int(np.searchsorted(ends, starts[low] + PIECE, "right")))
        first, last = starts[low], ends[high - 1]
        size = int(last - first)
        power, inverse = _powers(max(PIECE, 1 << (size - 1).bit_length()))
        total = np.zeros(size + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[data[first:last]] * power[:size], out=total[1:])
        s, e = starts[low:high] - first, ends[low:high] - first
        hashes[low:high] = mix((total[e] - total[s]) * inverse[s])
        low = high
    return Words(hashes, np.searchsorted(starts, offsets), starts, ends, data)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words in each text, and the texts' bounds.

    A text of fewer words, but not none, has one run: all its words.
    """
    lengths = np.diff(words.bounds)
    counts = np.where(lengths >= size, lengths - size + 1, np.minimum(lengths, 1))
    bounds = np.concatenate(([0], np.cumsum(counts)))
    first = np.arange(bounds[-1]) + np.repeat(words.bounds[:-1] - bounds[:-1], counts)
    end = np.repeat(words.bounds[1:], counts)
    total, factor = np.zeros(len(first), np.uint64), np.uint64(1)
    for k in range(size):
        at = first + k
        inside = at < end
        total += np.where(inside, words.hashes[np.where(inside, at, 0)], np.uint64(0)) * factor
        factor = np.uint64((int(factor) * int(_STEP)) & ((1 << 64) - 1))
    return mix(total), bounds


def run_hashes(words: Words, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of word runs of any length, given by their first word and the word after their last."""
    size = len(words.hashes)
    power, inverse = _powers(max(PIECE, 1 << size.bit_length()))
    total = np.zeros(size + 1, np.uint64)
    np.cumsum(words.hashes * power[:size], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts])


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each part hold about 1 MB, one text at least."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        low = 0
        while low < batch.num_rows:
            high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + SLICE_BYTES, "right")) - 1)
            yield batch.slice(low, high - low)
            low = high
