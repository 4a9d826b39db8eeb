"""Greedy word-piece token counts by a longest-match automaton.

The vocabulary is a trie. Each state knows where to go when the next symbol has
no edge (its failure link) and how many pieces that completes. Folding these
links into a full transition table leaves one table step per symbol, so
counting takes time linear in the text and no piece is ever built.

Some pieces only fit the end of a word, and only they do. A word's last byte is
therefore another symbol than the same byte elsewhere.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reviewlens.llm.words import NON_SPACE, scan, slices

BYTES = 256  # added to the last byte of a word


class Automaton(NamedTuple):
    """Next state and completed pieces for each state and byte, flattened.

    State 0 is the start of a piece, state 1 that of a word with no match.
    ``last`` is the number of pieces that a word's last byte completes, 0 where
    it does not fit.
    """

    following: np.ndarray
    pieces: np.ndarray
    last: np.ndarray


def _byte_of_character() -> dict[str, int]:
    """The printable characters that stand for bytes in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


def vocabulary(tokenizer_json: str, end_mark: str = "</w>") -> list[list[int]]:
    """Pieces of a byte-level tokenizer file as symbols; ``end_mark`` adds 256 to the byte before it."""
    to_byte, out = _byte_of_character(), []
    for piece in json.loads(tokenizer_json)["model"]["vocab"]:
        ends = piece.endswith(end_mark)
        body = piece[:len(piece) - len(end_mark)] if ends else piece
        if body and all(c in to_byte for c in body):
            out.append([*(to_byte[c] for c in body[:-1]), to_byte[body[-1]] + BYTES * ends])
    return out


def build_automaton(pieces: list[list[int]]) -> Automaton:
    """The automaton of a vocabulary whose symbols are bytes, plus 256 for the last byte of a word.

    States are visited by depth. A state whose string is a piece pops that
    piece and restarts; any other state does what its parent would do on the
    last symbol, which may pop several pieces.
    """
    edges: list[dict[int, int]] = [{}, {}]
    closing: list[list[int]] = [[], []]
    is_piece, depth = [False, False], [0, 0]
    for piece in pieces:
        state, ends = 0, piece[-1] >= BYTES
        for symbol in piece[:len(piece) - ends]:
            if symbol not in edges[state]:
                edges[state][symbol] = len(edges)
                edges.append({})
                closing.append([])
                is_piece.append(False)
                depth.append(depth[state] + 1)
            state = edges[state][symbol]
        if ends:
            closing[state].append(piece[-1] - BYTES)
        else:
            is_piece[state] = True
    following = np.ones((len(edges), BYTES), np.int32)
    popped, last = np.zeros((len(edges), BYTES), np.int16), np.zeros((len(edges), BYTES), np.int16)
    failure, at_failure = np.ones(len(edges), np.int32), np.zeros(len(edges), np.int16)
    for state in sorted(range(len(edges)), key=depth.__getitem__):
        if state > 1:
            following[state] = following[failure[state]]
            popped[state] = popped[failure[state]] + at_failure[state]
            after = last[failure[state]]
            last[state] = np.where(after > 0, after + at_failure[state], 0)
        for symbol, child in edges[state].items():
            if is_piece[child]:
                failure[child], at_failure[child] = 0, 1
            else:
                failure[child], at_failure[child] = following[state, symbol], popped[state, symbol]
        for symbol, child in edges[state].items():
            following[state, symbol], popped[state, symbol] = child, 0
        last[state, closing[state]] = 1
    return Automaton(following.reshape(-1), popped.reshape(-1), last.reshape(-1))


def count_words(automaton: Automaton, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Pieces of each word ``data[start:end]``; all words take their next symbol together.

    A word that the vocabulary cannot spell counts as one unknown token.
    """
    length = ends - starts
    order = np.argsort(-length, kind="stable")
    place, before_last = starts[order], length[order] - 1
    state, total = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
    for step in range(int(length.max(initial=1)) - 1):
        going = int(np.searchsorted(-before_last, -step, "left"))
        at = state[:going] * BYTES + data[place[:going] + step]
        total[:going] += automaton.pieces[at]
        state[:going] = automaton.following[at]
    last = automaton.last[state * BYTES + data[place + before_last]]
    out = np.empty(len(order), np.int64)
    out[order] = np.where(last == 0, 1, total + last)
    return out


_BUILT: dict[int, Automaton] = {}


def token_counts(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """``doc_id, n_words, n_tokens`` by greedy longest match from the left.

    Words are runs of non-space characters with A-Z in lower case. A null or
    empty text has no words. The distinct words of about 4 MB of text are
    counted at a time, so memory stays bounded for texts of any length.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = hash(shared.value)
        if name not in _BUILT:
            _BUILT[name] = build_automaton(vocabulary(shared.value))
        for batch in slices(batches):
            words = scan(batch.column("text"), NON_SPACE)
            _, where, back = np.unique(words.hashes, return_index=True, return_inverse=True)
            each = count_words(_BUILT[name], words.data, words.starts[where], words.ends[where])[back]
            total = np.concatenate(([0], np.cumsum(each)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(words.bounds)), pa.array(np.diff(total[words.bounds]))],
                names=["doc_id", "n_words", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_words long, n_tokens long")
