"""Automaton counts against greedy longest match spelled out."""

from __future__ import annotations

import os
import random
import re

import numpy as np

from reviewlens.llm.wordpiece_counts import BYTES, build_automaton, count_words, token_counts, vocabulary


def greedy(pieces, word):
    symbols, at, n, longest = (*word[:-1], word[-1] + BYTES), 0, 0, max(map(len, pieces), default=0)
    while at < len(symbols):
        size = next((k for k in range(min(longest, len(symbols) - at), 0, -1) if symbols[at:at + k] in pieces), 0)
        if not size:
            return 1
        at, n = at + size, n + 1
    return n


def test_random_vocabularies():
    rng = random.Random(4)
    for _ in range(60):
        pieces = {(*(rng.choice(b"abc") for _ in range(rng.randrange(5))), rng.choice(b"abc") + BYTES * rng.randrange(2)) for _ in range(25)}
        words = ["".join(rng.choice("abcd"[:rng.choice([3, 3, 3, 4])]) for _ in range(rng.randrange(1, 14))).encode() for _ in range(100)]
        ends = np.cumsum([len(w) for w in words])
        got = count_words(build_automaton([list(p) for p in pieces]), np.frombuffer(b"".join(words), np.uint8),
                          ends - [len(w) for w in words], ends)
        assert got.tolist() == [greedy(pieces, w) for w in words]


def test_words_end_with_pieces_for_word_ends():
    """The longest piece would take the last letter without its end mark; the word is spelled all the same."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        pieces = vocabulary(f.read())
    known, automaton = {tuple(p) for p in pieces}, build_automaton(pieces)
    assert {(b + BYTES,) for b in range(256)} <= known  # so every word can be spelled
    for word in ("für", "thre", "the", "unbelievable", "x" * 40):
        data = np.frombuffer(word.encode(), np.uint8)
        assert count_words(automaton, data, np.array([0]), np.array([len(data)])).tolist() == [greedy(known, word.encode())]
    assert greedy(known, "für".encode()) > 1


def test_documents(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        source = f.read()
    rows = [(1, None), (2, ""), (3, " \n"), (4, "The Unbelievable 中文 naïve,words"), (5, "x" * 5_000), (5, "the the")]
    pieces = {tuple(p) for p in vocabulary(source)}
    got = token_counts(spark.createDataFrame([(*r, "c") for r in rows], "doc_id long, text string, n_words string"), source).collect()
    want = [[greedy(pieces, w.encode()) for w in re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())] for _, t in rows]
    assert [tuple(r) for r in got] == [(i, len(w), sum(w)) for (i, _), w in zip(rows, want)]
    assert token_counts(spark.createDataFrame([], "doc_id long, text string"), source).collect() == []
