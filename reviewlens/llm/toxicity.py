"""Toxicity grades by cumulative-link ordinal regression on the words of a text.

``P(grade > j) = sigmoid(score - cut_j)``: one sparse weight vector gives the
score, shared by all thresholds, and only the cuts differ between grades.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.words import LETTERS_DIGITS, scan, slices
from reviewlens.plans.common import materialize


class SeverityModel(NamedTuple):
    """Word hashes in order, their weights, and the increasing cuts between grades."""

    words: np.ndarray
    weights: np.ndarray
    cuts: np.ndarray

    def above(self, scores: np.ndarray) -> np.ndarray:
        """Probability of a grade above 0, 1, ... for each score."""
        return 1 / (1 + np.exp(self.cuts[None, :] - scores[:, None]))


def _word_sets(docs: DataFrame, extra: str) -> DataFrame:
    """Distinct words of each text as 64-bit hashes, with the integer column ``extra``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = scan(batch.column("text"), LETTERS_DIGITS)
            own = [np.unique(words.hashes[a:b]).view(np.int64) for a, b in zip(words.bounds[:-1], words.bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(extra), pa.array(own, pa.list_(pa.int64()))], names=[extra, "words"])

    return docs.select(extra, "text").mapInArrow(run, f"{extra} int, words array<long>")


def _fit(rows: np.ndarray, columns: np.ndarray, grades: np.ndarray, width: int,
         steps: int = 600, penalty: float = 2e-4, rate: float = 0.1) -> tuple[np.ndarray, np.ndarray]:
    """Maximise the penalised likelihood by Adam steps over all rows."""
    top = int(grades.max())
    share = np.array([(grades > j).mean() for j in range(top)])
    point = np.concatenate((np.zeros(width), np.log(1 - share) - np.log(share)))
    mean, square = np.zeros_like(point), np.zeros_like(point)
    for step in range(1, steps + 1):
        weights, cuts = point[:width], np.concatenate(([-np.inf], point[width:], [np.inf]))
        score = np.bincount(rows, weights[columns], len(grades))
        upper, lower = (1 / (1 + np.exp(-(cuts[grades + k] - score))) for k in (1, 0))
        likely = np.maximum(upper - lower, 1e-12)
        by_score = upper + lower - 1
        slope = np.concatenate((np.bincount(columns, by_score[rows], width), np.zeros(top)))
        for j in range(top):
            slope[width + j] = ((upper * (1 - upper) / likely)[grades == j].sum()
                                - (lower * (1 - lower) / likely)[grades == j + 1].sum())
        slope = slope / len(grades)
        slope[:width] -= penalty * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope ** 2
        point = point + rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
        point[width:] = np.maximum.accumulate(point[width:] + 1e-6 * np.arange(top))
    return point[:width], point[width:]


def fit_severity(docs: DataFrame, grades: DataFrame, max_rows: int = 20_000, max_words: int = 2_000,
                 least_rows: int = 4, severe_words: int | None = None) -> SeverityModel:
    """Fit the model on at most ``max_rows`` graded documents.

    ``grades`` has ``doc_id`` and an integer ``grade`` from 0; null grades are
    skipped. The rows are the first by a hash of their id. Words count when
    ``least_rows`` of these texts hold them and graded ones do so far more
    often than chance; the ``max_words`` clearest are kept. With no row above
    grade 0, or none at 0, the model has no words and its cuts lie beyond any
    score, so every text gets grade 0 or 1 respectively.

    Labels that only say toxic or not (1 or 0) carry no severity. With
    ``severe_words``, a toxic row with that many of the clear words gets grade
    2, so the scale rises with how much of a text is offensive.
    """
    chosen = (grades.where("grade is not null").select("doc_id", F.col("grade").cast("int").alias("grade"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    graded = materialize(docs.sparkSession, _word_sets(
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "grade"), "graded-words")
    seen = dict(graded.groupBy("grade").count().collect())
    total, positive = sum(seen.values()), sum(n for grade, n in seen.items() if grade > 0)
    if not 0 < positive < total:
        return SeverityModel(np.zeros(0, np.uint64), np.zeros(0), np.array([-50.0 if positive else 50.0]))
    share = positive / total
    clear = (F.col("k") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share))
    words = (graded.select("grade", F.explode("words").alias("word")).groupBy("word")
             .agg(F.count("*").alias("n"), F.count_if(F.col("grade") > 0).alias("k"))
             .where(F.col("n") >= least_rows).withColumn("clear", clear).where("clear >= 5")
             .orderBy(F.desc("clear"), "word").limit(max_words).select("word"))
    words = np.sort(np.array([r[0] for r in words.collect()], np.int64).view(np.uint64))
    table = graded.select("grade", F.array_intersect(
        "words", F.array(*(F.lit(int(x)) for x in words.view(np.int64))).cast("array<long>")).alias("words")).toArrow()
    lists = table.column("words").combine_chunks()
    columns = np.searchsorted(words, lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64))
    rows = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    levels = table.column("grade").to_numpy().astype(np.int64)
    if severe_words is not None:
        levels = np.where(levels > 0, 1 + (np.bincount(rows, minlength=len(levels)) >= severe_words), 0)
    weights, cuts = _fit(rows, columns, levels, len(words))
    return SeverityModel(words, weights, cuts)


def severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """``doc_id, expected_severity, toxic`` of every document.

    ``expected_severity`` is the mean grade under the model; ``toxic`` says
    that a grade above 0 is likelier than not. A word counts once however
    often it occurs. A null or empty text scores as one without known words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in slices(batches):
            words = scan(batch.column("text"), LETTERS_DIGITS)
            score = np.zeros(batch.num_rows)
            if len(known.words):
                at = np.minimum(np.searchsorted(known.words, words.hashes), len(known.words) - 1)
                hit = known.words[at] == words.hashes
                owner = np.repeat(np.arange(batch.num_rows), np.diff(words.bounds))[hit]
                once = np.unique(owner * len(known.words) + at[hit])
                score = np.bincount(once // len(known.words), known.weights[once % len(known.words)], batch.num_rows)
            above = known.above(score)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(above.sum(1)), pa.array(above[:, 0] > 0.5)],
                names=["doc_id", "expected_severity", "toxic"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, expected_severity double, toxic boolean")
