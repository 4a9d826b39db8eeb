"""Personal data in texts: fixed formats plus identifiers found by their context.

Fixed rules find e-mail and IP addresses, card and phone numbers. These seed
entities induce lexical patterns, the two words in front of them. A pattern is
scored by how much of what follows it, anywhere in the corpus, is a known
identifier; identifier-like strings that the rules miss are scored by their
patterns, and so on for a few rounds. Patterns of high confidence then mark the
unseen identifiers behind them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.words import LETTERS_DIGITS, scan, shingles, slices
from reviewlens.plans.common import materialize

KINDS = ("email", "ip", "card", "phone")
PATTERNS_AT_ONCE = 1_000_000

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]+")
_WORD = re.compile(r"[0-9A-Za-z\u0080-\U0010FFFF]+")

# Identifier-like strings that the fixed rules do not accept.
_LIKELY = (
    ("email", re.compile(r"(?<![\w.%+@-])[\w.%+-]{1,64}@[A-Za-z0-9-]{1,64}(?![\w.@-])")),
    ("ip", re.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{1,4}:){3,7}[0-9A-Fa-f]{1,4}(?![\w:])")),
    ("card", re.compile(r"(?<![\w.+-])[0-9](?:[ -]?[0-9]){12,18}(?!\w|[ -]?[0-9])")),
    ("phone", re.compile(r"(?<![\w.+-])\(?[0-9](?:[ ().-]{0,2}[0-9]){6,14}(?!\w|[ -]?[0-9])")),
)


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans ``(kind, start, end)`` of the fixed rules, by kind and then by start.

    Matches of a kind are the leftmost, non-overlapping ones; one that fails
    its length, range or checksum rule is dropped and not tried again shorter.
    Every rule takes time linear in the text.
    """
    out, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        match = _DOMAIN.match(text, at + 1) if start < at else None
        if match:
            out.append(("email", start, match.end()))
            done = match.end()
        else:
            done = max(done, at + 1)
        at = text.find("@", done)
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            out.append(("ip", m.start(), m.end()))
    for m in _CARD.finditer(text):
        if 13 <= m.end() - m.start() < 40:
            digits = "".join(_DIGITS.findall(m[0]))
            if 13 <= len(digits) <= 19 and _luhn(digits):
                out.append(("card", m.start(), m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= sum(map(len, _DIGITS.findall(m[0]))) <= 15:
                out.append(("phone", m.start(), m.end()))
    return out


def _likely_spans(text: str, taken: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Identifier-like strings that overlap neither a base span nor each other."""
    out, busy = [], sorted((a, b) for _, a, b in taken)
    for kind, pattern in _LIKELY:
        if (kind == "email" and "@" not in text) or (kind == "ip" and ":" not in text):
            continue
        for m in pattern.finditer(text):
            if all(b <= m.start() or a >= m.end() for a, b in busy):
                out.append((kind, m.start(), m.end()))
                busy.append((m.start(), m.end()))
    return out


_SPAN = "struct<kind:string,start:int,end:int>"
_MENTION = "struct<kind:string,start:int,end:int,known:boolean,instance:string,pattern:bigint>"


def mentions(docs: DataFrame) -> DataFrame:
    """``doc_id, base, mentions`` per document: base spans, and every identifier
    or identifier-like string with its normal form and the hash of its pattern."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in slices(batches):
            base, found, contexts = [], [], []
            for text in batch.column("text").to_pylist():
                text = text or ""
                known = base_spans(text)
                base.append([{"kind": k, "start": a, "end": b} for k, a, b in known])
                own = []
                for is_known, spans in ((True, known), (False, _likely_spans(text, known))):
                    for kind, start, end in spans:
                        before = _WORD.findall(text, max(0, start - 80), start)[-2:]
                        name = text[start:end].lower() if kind in ("email", "ip") else "".join(_DIGITS.findall(text[start:end]))
                        own.append({"kind": kind, "start": start, "end": end, "known": is_known, "instance": name,
                                    "pattern": len(contexts) if len(before) == 2 else None})
                        if len(before) == 2:
                            contexts.append(" ".join(before))
                found.append(own)
            keys = shingles(scan(pa.array(contexts, pa.string()), LETTERS_DIGITS), 2)[0].view(np.int64).tolist()
            for own in found:
                for mention in own:
                    if mention["pattern"] is not None:
                        mention["pattern"] = keys[mention["pattern"]]
            kinds = pa.list_(pa.struct([*base_type.value_type, ("known", pa.bool_()), ("instance", pa.string()),
                                        ("pattern", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(base, base_type), pa.array(found, kinds)],
                                             names=["doc_id", "base", "mentions"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, base array<{_SPAN}>, mentions array<{_MENTION}>")


def _occurrences(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    """``pattern, total``: how often each pattern's two words are followed by anything.

    One pass over the texts for each million patterns.
    """
    spark, blocks = docs.sparkSession, max(1, -(-patterns.count() // PATTERNS_AT_ONCE))
    out = None
    for block in range(blocks):
        part = patterns.where(F.pmod(F.xxhash64("pattern"), F.lit(blocks)) == block).toArrow()
        wanted = spark.sparkContext.broadcast(np.sort(part.column("pattern").to_numpy().astype(np.int64).view(np.uint64)))

        def run(batches: Iterator[pa.RecordBatch], wanted=wanted) -> Iterator[pa.RecordBatch]:
            known = wanted.value
            for batch in slices(batches) if len(known) else ():
                keys = shingles(scan(batch.column("text"), LETTERS_DIGITS), 2)[0]
                at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
                times = np.bincount(at[known[at] == keys], minlength=len(known))
                seen = np.flatnonzero(times)
                yield pa.RecordBatch.from_arrays([pa.array(known[seen].view(np.int64)), pa.array(times[seen])],
                                                 names=["pattern", "total"])

        counted = docs.select("text").mapInArrow(run, "pattern long, total long")
        out = counted if out is None else out.unionByName(counted)
    return out.groupBy("pattern").agg(F.sum("total").alias("total"))


def confident_patterns(docs: DataFrame, found: DataFrame, rounds: int = 3, least_seeds: int = 3,
                       confidence: float = 0.6) -> DataFrame:
    """``kind, pattern, score`` of the patterns that lead to identifiers.

    A pattern needs ``least_seeds`` different known identifiers. Its score is
    the summed belief in the identifiers behind it over all its occurrences
    plus one; the belief in an unseen identifier is the chance that one of its
    patterns is right about it.
    """
    spark = docs.sparkSession
    edges = (found.select(F.explode("mentions").alias("m")).select("m.*").where("pattern is not null")
             .groupBy("kind", "pattern", "instance").agg(F.max("known").alias("known"), F.count("*").alias("n")))
    edges = materialize(spark, edges, "pattern-edges")
    seeded = edges.where("known").groupBy("kind", "pattern").count().where(F.col("count") >= least_seeds)
    edges = edges.join(seeded.drop("count"), ["kind", "pattern"], "left_semi")
    edges = materialize(spark, edges.join(_occurrences(docs, edges.select("pattern").distinct()), "pattern"), "pattern-edges")
    belief = edges.select("kind", "instance", "known").distinct().select(
        "kind", "instance", F.col("known").cast("double").alias("belief"))
    for _ in range(rounds):
        scores = (edges.join(belief, ["kind", "instance"]).groupBy("kind", "pattern")
                  .agg((F.sum(F.col("n") * F.col("belief")) / (F.max("total") + 1)).alias("score")))
        scores = materialize(spark, scores, "pattern-scores")
        wrong = F.exp(F.sum(F.log(F.greatest(1 - F.least("score", F.lit(1.0)), F.lit(1e-9)))))
        belief = (edges.join(scores, ["kind", "pattern"]).groupBy("kind", "instance")
                  .agg(F.when(F.max("known"), 1.0).otherwise(1 - wrong).alias("belief")))
    return scores.where(F.col("score") >= confidence)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every document: ``doc_id, base, spans``.

    ``base`` holds the spans of the fixed rules, ``spans`` those and the ones
    found by context, as ``(kind, start, end)`` in code points, end exclusive,
    in the order of ``KINDS`` and then by start. ``docs`` needs a unique
    ``doc_id`` and ``text``; a null or empty text has no spans.
    """
    found = materialize(docs.sparkSession, mentions(docs), "mentions")
    patterns = confident_patterns(docs, found)
    new = (found.select("doc_id", F.explode("mentions").alias("m")).select("doc_id", "m.*").where("not known")
           .join(patterns, ["kind", "pattern"], "left_semi")
           .groupBy("doc_id").agg(F.collect_list(F.struct("kind", "start", "end")).alias("new")))
    rank = F.array(*map(F.lit, KINDS))
    merged = F.array_sort(F.transform(
        F.concat("base", F.coalesce("new", F.array().cast(f"array<{_SPAN}>"))),
        lambda s: F.struct(F.array_position(rank, s["kind"]).alias("rank"), s["start"].alias("start"), s["end"].alias("end"),
                           s["kind"].alias("kind"))))
    return found.select("doc_id", "base").join(new, "doc_id", "left").select(
        "doc_id", "base", F.transform(merged, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"),
                                                                 s["end"].alias("end"))).alias("spans"))


def redact(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` with every span of ``found(doc_id, spans)`` replaced by ``[kind]``.

    Overlapping spans become one mark, named for the first. Texts without
    spans, null texts and all other columns stay as they are.
    """
    spans = "_".join(["spans", *docs.columns])  # a name that no column has
    hits = found.where(F.size("spans") > 0).select(
        F.col("doc_id"), F.array_sort(F.transform("spans", lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))).alias(spans))

    def cleaned(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([None if s is None or t is None else _marked(t, s) for t, s in zip(texts, spans)], dtype=object)

    mark = F.pandas_udf(cleaned, "string")
    return (docs.join(hits, "doc_id", "left")
            .withColumn("text", F.when(F.col(spans).isNotNull(), mark("text", spans)).otherwise(F.col("text")))
            .select(docs.columns))


def _marked(text: str, spans: list) -> str:
    out, at = [], 0
    for s in spans:
        if s["start"] >= at:
            out += [text[at:s["start"]], f"[{s['kind']}]"]
        at = max(at, s["end"])
    return "".join([*out, text[at:]])
