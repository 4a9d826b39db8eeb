"""Packed sequences: exact round trip of token ids, no padding, neighbours on the curve."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest

from reviewlens.llm.packing import hilbert_key, pack


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


@pytest.mark.parametrize("controls_as_text", [True, False])
def test_round_trip_and_sequence_lengths(spark, small_dir, tokenizer_json, controls_as_text):
    from tokenizers import Tokenizer
    odd = [(-1, None), (-2, ""), (-3, "Ünï.code, İstanbul ΑΣ é.́ it's. a.b,c ... 's'.x <|endoftext|> x y"),
           (-4, "lorem, Ipsum. " * 20_000), (-5, " \n")]
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").unionByName(
        spark.createDataFrame(odd, "doc_id long, text string"))
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = controls_as_text
    want = {r.doc_id: [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2] for r in docs.collect()}
    pieces = pack(docs.repartition(3), tokenizer_json, controls_as_text=controls_as_text).collect()
    got, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(got.setdefault(p.doc_id, [])) and p.ids_crc32 == zlib.crc32(p.ids)
        assert p.doc_tokens == len(want[p.doc_id]) and p.length == len(p.ids) // 4
        got[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert got == want
    for parts in sequences.values():
        end = 0
        for offset, n in sorted(parts):
            assert offset == end
            end += n
        assert end <= 4096 and end & (end - 1) == 0


def test_empty_table(spark, tokenizer_json):
    assert pack(spark.createDataFrame([], "doc_id long, text string"), tokenizer_json).collect() == []


def test_the_curve_visits_every_cell_in_unit_steps():
    cells = np.array(np.meshgrid(*[range(8)] * 3)).reshape(3, -1).T
    key = hilbert_key(cells, 3)
    assert sorted(key) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(key)], axis=0)).sum(1) == 1).all()
