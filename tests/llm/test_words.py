"""Memory that the word arrays take on a large batch of texts."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa

from reviewlens.llm.words import LETTERS_DIGITS, scan, shingles, slices


def test_a_large_batch_takes_little_working_memory():
    """16 MB of texts in one batch; every run of two words is hashed."""
    texts = pa.array([" ".join(f"w{i * k % 9973}" for k in range(350)) for i in range(8000)])
    batch = pa.RecordBatch.from_arrays([texts], names=["text"])
    tracemalloc.start()
    runs = sum(len(shingles(scan(part.column("text"), LETTERS_DIGITS), 2)[0]) for part in slices(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert runs == 8000 * 349
    assert peak < 40 << 20
