"""Passages that documents share, exactly or with small edits, by collinear chaining.

Texts are sampled to seeds: of every ten neighbouring five-word runs the one
with the smallest hash. A stretch reaches from one seed to another some thirty
words on. Documents meet where they hold stretches with the same two ends, so a
line that is frequent by itself brings nobody together. Equal stretches form a
class, whose members are linked with one of them; classes with the same ends are
compared until all that are alike are joined. Links in the same order in
both documents form chains, found with a Fenwick tree, and links of a chain that
overlap are one passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.llm.words import LETTERS_DIGITS, mix, run_hashes, scan, shingles, slices

SEED_WORDS, NEIGHBOURS = 5, 10
# How many words further than the nearest possible seed a stretch may end, so that edits at its end do no harm.
SLACK = 14
GAP_COST = 0.25
# Stretches compared at a time.
BLOCK = 1 << 15


def seeds(docs: DataFrame) -> DataFrame:
    """``doc_id, version, key, at, nth``: sampled word runs with their first word and their rank in the text.

    ``version`` tells apart the texts of rows that repeat a ``doc_id``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = scan(batch.column("text"), LETTERS_DIGITS)
            keys, bounds = shingles(words, SEED_WORDS)
            counts = np.where(np.diff(words.bounds) >= SEED_WORDS, np.diff(bounds), 0)
            owner = np.repeat(np.arange(len(counts)), np.diff(bounds))
            lowest = np.concatenate((keys, np.full(NEIGHBOURS, np.iinfo(np.uint64).max)))
            lowest = np.minimum.reduce([lowest[k:k + len(keys)] for k in range(NEIGHBOURS)]) if len(keys) else keys
            chosen = np.zeros(len(keys), bool)
            for back in range(min(NEIGHBOURS, len(keys))):
                chosen[back:] |= lowest[:len(keys) - back] == keys[back:]
            at = np.flatnonzero(chosen & (counts[owner] > 0))
            doc = owner[at]
            version = run_hashes(words, words.bounds[:-1], words.bounds[1:]).astype(np.uint32).view(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(doc)), pa.array(version[doc]), pa.array(keys[at].view(np.int64)),
                 *(pa.array(v.astype(np.int32)) for v in (at - bounds[doc], np.arange(len(at)) - np.searchsorted(doc, doc)))],
                names=["doc_id", "version", "key", "at", "nth"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.where("doc_id is not null").select("doc_id", "text")
            .mapInArrow(run, f"doc_id {kind}, version int, key long, at int, nth int"))


def pieces(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of ``data`` one after another, and their bounds."""
    bounds = np.concatenate(([0], np.cumsum(size)))
    return data[np.arange(bounds[-1]) + np.repeat(start - bounds[:-1], size)], bounds


def stretches(texts: DataFrame, reach: int) -> DataFrame:
    """Stretches of ``reach`` words or slightly more between the seeds ``s`` of each text that other documents have too.

    Returns ``ends, codes, doc_id, at, size, nth, near``: a hash of both end
    seeds, two bytes for each seed from end to end, the place, and whether no
    shorter stretch has the same first or the same last seed.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("s")
            offsets = lists.offsets.to_numpy()
            doc = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
            at, nth, key = (lists.flatten().field(k).to_numpy() for k in range(3))
            order = np.lexsort((at, doc))
            at, nth, key = at[order].astype(np.int64), nth[order].astype(np.int64), key[order].view(np.uint64)
            new = np.concatenate(([True], (np.diff(at) != 0) | (np.diff(doc) != 0)))[:len(at)]
            doc, at, nth, key = doc[new], at[new], nth[new], key[new]
            place = doc << 32 | at
            low = np.searchsorted(place, place + reach - SEED_WORDS)
            high = np.searchsorted(place, place + reach - SEED_WORDS + SLACK)
            first = np.repeat(np.arange(len(at)), high - low)
            last, _ = pieces(np.arange(len(at)), low, high - low)
            # Of equal seeds that could end a stretch only the nearest does, or repeated words would make very many.
            order = np.lexsort((place, key, doc))
            before = np.full(len(at), -1)
            same = (key[order[1:]] == key[order[:-1]]) & (doc[order[1:]] == doc[order[:-1]])
            before[order[1:][same]] = order[:-1][same]
            keep = before[last] < low[first]
            first, last = first[keep], last[keep]
            near = (last == low[first]) | (first == np.searchsorted(place, place - reach + SEED_WORDS, "right")[last] - 1)
            # Seeds that no other document has are missing here; a code of their own stands for each.
            ranks = np.zeros(batch.num_rows, np.int64)
            np.maximum.at(ranks, doc, nth + 1)
            start = np.cumsum(ranks) - ranks
            codes = mix(np.arange(ranks.sum()).astype(np.uint64) + mix(np.repeat(
                batch.column("version").to_numpy().astype(np.uint64), ranks))).astype("<u2")
            codes[start[doc] + nth] = key.astype("<u2")
            inner, bounds = pieces(codes, start[doc[first]] + nth[first], nth[last] - nth[first] + 1)
            ends = mix(key[first] + mix(key[last]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ends.view(np.int64)),
                 pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer((2 * bounds).astype(np.int32)), pa.py_buffer(inner)]),
                 batch.column("doc_id").take(pa.array(doc[first])),
                 *(pa.array(v.astype(np.int32)) for v in (at[first], at[last] - at[first] + SEED_WORDS, nth[first])), pa.array(near)],
                names=["ends", "codes", "doc_id", "at", "size", "nth", "near"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(run, f"ends long, codes binary, doc_id {kind}, at int, size int, nth int, near boolean")


def equal_share(codes: pa.Array, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Share of seeds that stretches ``one`` and ``two`` have in common, in the same order."""
    bounds = np.frombuffer(codes.buffers()[1], np.int32)[codes.offset:codes.offset + len(codes) + 1] // 2
    data, size = np.frombuffer(codes.buffers()[2], "<u2").astype(np.int32), np.diff(bounds)
    longer, out = np.maximum(size[one], size[two]), np.zeros(len(one))
    for width in np.unique(longer):
        now, steps = np.flatnonzero(longer == width), np.arange(width)[:, None]
        a, b = one[now], two[now]
        own = np.where(steps < size[a], data[bounds[a] + np.minimum(steps, size[a] - 1)], -1)
        other = np.where(steps < size[b], data[bounds[b] + np.minimum(steps, size[b] - 1)], -2)
        best = np.zeros((width + 1, len(now)), np.int8)
        for i in range(width):
            joined = best[:-1] + (other == own[i])
            np.maximum(joined, best[1:], out=best[1:])
            np.maximum.accumulate(best, axis=0, out=best)
        out[now] = best[-1] / width
    return out


def best_chains(x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
    """Chains of matches ``(x[i], y[i])`` that rise in both ranks, best first.

    A match adds one, a skipped seed on either side costs a quarter. Runs of
    matches without a skip are one link each. Links are taken by ``x``; a
    Fenwick tree over ``y`` holds the best score of the chains that end before.
    No match is in two chains.
    """
    order = np.lexsort((y, x))
    step = np.concatenate(([True], (np.diff(x[order]) != 1) | (np.diff(y[order]) != 1)))
    first = np.flatnonzero(step)
    last = np.concatenate((first[1:], [len(order)])) - 1
    x0, x1, y0, y1 = (v[order[i]].tolist() for v, i in ((x, first), (x, last), (y, first), (y, last)))
    ranks = {v: i + 1 for i, v in enumerate(sorted(set(y1)))}
    ends = sorted(ranks)
    below = np.searchsorted(ends, y0, "left").tolist()
    tree = [(-np.inf, -1)] * (len(ends) + 1)
    score, back, waiting = [0.0] * len(x0), [-1] * len(x0), sorted(range(len(x0)), key=x1.__getitem__)
    entered = 0
    for i in range(len(x0)):
        while entered < len(waiting) and x1[waiting[entered]] < x0[i]:
            j, entered = waiting[entered], entered + 1
            entry, k = (score[j] + GAP_COST * (x1[j] + y1[j]), j), ranks[y1[j]]
            while k < len(tree):
                tree[k] = max(tree[k], entry)
                k += k & -k
        before, k = (-np.inf, -1), below[i]
        while k:
            before = max(before, tree[k])
            k -= k & -k
        joined = before[0] - GAP_COST * (x0[i] + y0[i] - 2)
        score[i] = x1[i] - x0[i] + 1 + max(0.0, joined)
        back[i] = before[1] if joined > 0 else -1
    used, out = [False] * len(x0), []
    for i in sorted(range(len(x0)), key=lambda i: -score[i]):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(order[first[i]:last[i] + 1])
            i = back[i]
        if chain:
            out.append(np.concatenate(chain[::-1]))
    return out


def joined(parts: list[tuple], percent: int) -> list[tuple]:
    """Join alike parts of a chain, ``start, end, other start, other end, alike``, where the whole is still alike.

    Words between parts count as different. What is less than ``percent`` per
    cent alike is cut at its longest gap and each side is judged by itself.
    """
    waiting, out = [parts], []
    while waiting:
        now = waiting.pop()
        a, b, c, d = now[0][0], now[-1][1], now[0][2], now[-1][3]
        share = sum(p[4] * min(p[1] - p[0], p[3] - p[2]) for p in now) / max(b - a, d - c) if len(now) > 1 else now[0][4]
        if len(now) == 1 or 100 * share >= percent:
            out.append((a, b, c, d, share))
        else:
            gaps = [max(q[0] - p[1], q[2] - p[3]) for p, q in zip(now, now[1:])]
            cut = gaps.index(max(gaps)) + 1
            waiting += [now[cut:], now[:cut]]
    return out


def fewest(passages: list[tuple]) -> list[tuple]:
    """The fewest passages that together hold every word of all, by start and end."""
    out, best, covered = [], None, -1
    for passage in sorted(passages, key=lambda p: (p[0], -p[1])):
        if best and passage[0] > covered:
            out.append(best)
            covered, best = best[1], None
        if passage[1] > (best[1] if best else covered):
            best = passage
    return out + [best] if best else out


def alike_forest(rows: pa.RecordBatch, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links ``one, two, share`` that join all stretches with the same ends that are alike, directly or through others.

    In each group one stretch at a time, reached ones first, is compared with all
    that are not yet reached, for all groups at once. So the links are as many
    as the stretches, and no pair is left out unless both are already joined.
    """
    ends, shared = rows.column("ends").to_numpy(), rows.column("other_at").is_valid().to_numpy(zero_copy_only=False)
    doc = rows.column("doc_id").dictionary_encode().indices.to_numpy()
    codes, count = rows.column("codes"), rows.num_rows
    size = pc.binary_length(codes).to_numpy()
    reached, done, now = np.zeros(count, bool), np.zeros(count, bool), np.arange(count)
    out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    while len(now):
        starts = np.flatnonzero(np.concatenate(([True], np.diff(ends[now]) != 0)))
        sizes = np.diff(np.concatenate((starts, [len(now)])))
        chosen = np.minimum.reduceat(now + count * ~reached[now], starts) % count
        two = np.repeat(chosen, sizes)
        # Seeds in common are no more than the shorter stretch has.
        fits = (~reached[now] & (now != two) & ((doc[now] != doc[two]) | shared[two])
                & (100 * np.minimum(size[now], size[two]) >= percent * np.maximum(size[now], size[two])))
        one, two = now[fits], two[fits]
        share = np.concatenate([np.zeros(0), *(equal_share(codes, one[k:k + BLOCK], two[k:k + BLOCK]) for k in range(0, len(one), BLOCK))])
        alike = 100 * share >= percent
        one, two, share = one[alike], two[alike], share[alike]
        out.append((one, two, share))
        # The first stretch of a tree is linked back, unless other documents hold it as it is.
        begun, at = np.unique(two, return_index=True)
        back = at[~reached[begun] & ~shared[begun]]
        out.append((two[back], one[back], share[back]))
        reached[one] = reached[chosen] = done[chosen] = True
        left = np.repeat(np.logical_or.reduceat(~reached[now], starts), sizes)
        now = now[left & ~done[now]]
    return tuple(np.concatenate(v) for v in zip(*out))


def links(held: DataFrame, percent: int) -> DataFrame:
    """Pairs of alike stretches, from rows ordered by ``ends``.

    A stretch that other documents hold too is linked with ``other``. One member of
    each class (``first``) and every stretch that only one document holds are
    compared with those of all other classes with the same ends.
    """
    names = ["doc_id", "at", "size", "nth", "other_id", "other_at", "other_size", "other_nth", "alike"]

    def compared(rows: pa.RecordBatch) -> pa.RecordBatch:
        rows = rows.append_column("alone", rows.column("other_at").is_null())
        rows = rows.take(pc.sort_indices(rows, sort_keys=[(c, "ascending") for c in ("ends", "alone", "doc_id", "at")]))
        one, two, share = alike_forest(rows, percent)
        one, two = rows.take(pa.array(one)), rows.take(pa.array(two))
        # Within a document, the copy in another document stands for the stretch.
        same = pc.equal(one.column("doc_id"), two.column("doc_id"))
        other = [pc.if_else(same, two.column(o), two.column(c)) for c, o in zip(names[:4], names[4:8])]
        return pa.RecordBatch.from_arrays([*(one.column(c) for c in names[:4]), *other, pa.array(share)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = []
        for batch in batches:
            member = batch.filter(pc.and_(batch.column("near"), batch.column("other_at").is_valid()))
            yield pa.RecordBatch.from_arrays([*(member.column(c) for c in names[:-1]), pa.array(np.ones(member.num_rows))], names=names)
            alone = batch.filter(pc.or_(batch.column("first"), batch.column("other_at").is_null()))
            if alone.num_rows:
                ends = alone.column("ends").to_numpy()
                if waiting and waiting[-1].column("ends")[0].as_py() != ends[-1] or not waiting:
                    cut = int(np.searchsorted(ends, ends[-1]))
                    yield compared(pa.concat_batches([*waiting, alone.slice(0, cut)]))
                    waiting, alone = [], alone.slice(cut)
                waiting.append(alone)
        if waiting:
            yield compared(pa.concat_batches(waiting))

    kind = held.schema["doc_id"].dataType.simpleString()
    return held.mapInArrow(run, f"doc_id {kind}, at int, size int, nth int, other_id {kind}, other_at int, other_size int, "
                                "other_nth int, alike double").where("doc_id != other_id")


def shared_passages(docs: DataFrame, least_words: int = 50, percent: int = 60) -> DataFrame:
    """Passages of ``docs(doc_id, text)`` that another document has too.

    Returns ``doc_id, start_word, end_word, other_id, other_start, other_end,
    alike``; ends are exclusive and words are runs of letters and digits. The
    span reaches from the first to the last common seed, so up to nine words
    at either end of the true passage may lie outside. Every exact passage of
    ``least_words`` is found, at each place where a document holds it.
    ``alike`` is the matched share of the seeds, at least ``percent`` per cent;
    one changed word removes up to five word runs, so this is far below the
    share of equal words.

    Copies are not listed in all pairs: where many documents hold the same
    stretch of some thirty words, each is linked with the first of them, and the
    first with the last. Different versions of a stretch are linked so that all
    that are alike are joined, directly or through others; none is left out for
    being frequent. Versions that are not alike are all compared, so that work can
    grow with the square of their number, but never with that of copies. Null and
    short texts and rows without a ``doc_id`` share nothing.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    reach = least_words - 2 * (NEIGHBOURS - 1)
    key, ends, equal = (Window.partitionBy(*c) for c in (["key"], ["ends"], ["ends", "codes"]))
    elsewhere = lambda w: F.min("doc_id").over(w) != F.max("doc_id").over(w)
    common = seeds(docs).withColumn("common", elsewhere(key)).where("common")
    texts = common.groupBy("doc_id", "version").agg(F.collect_list(F.struct("at", "nth", "key")).alias("s"))
    place = F.struct("doc_id", "at", "size", "nth")
    held = (stretches(texts, reach).repartition("ends").sortWithinPartitions("ends", "codes")
            .withColumn("common", elsewhere(ends)).where("common")
            .withColumn("low", F.min(place).over(equal)).withColumn("high", F.max(place).over(equal))
            .withColumn("other", F.when(F.col("doc_id") != F.col("low.doc_id"), F.col("low"))
                        .when(F.col("doc_id") != F.col("high.doc_id"), F.col("high")))
            .select("ends", "codes", "doc_id", "at", "size", "nth", "near", (place == F.col("low")).alias("first"),
                    F.col("other.doc_id").alias("other_id"), *(F.col(f"other.{c}").alias(f"other_{c}") for c in ("at", "size", "nth"))))
    pairs = links(held, percent).groupBy("doc_id", "other_id").agg(
        F.collect_list(F.struct("at", "size", "nth", "other_at", "other_size", "other_nth", "alike")).alias("m"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, rows = batch.column("m"), []
            offsets = lists.offsets.to_numpy()
            at, size, nth, other_at, other_size, other_nth, alike = (lists.values.field(k).to_numpy() for k in range(7))
            end, other_end = at + size, other_at + other_size
            pair = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
            order = np.lexsort((-size, other_nth, nth, pair))
            longest = order[np.concatenate(([True], np.any([np.diff(v[order]) != 0 for v in (other_nth, nth, pair)], axis=0)))[:len(order)]]
            bounds = np.searchsorted(pair[longest], np.arange(batch.num_rows + 1))
            # Most pairs have nothing but links that overlap in both texts, in the same order: one passage.
            before, after = longest[:-1], longest[1:]
            follows = ((nth[after] > nth[before]) & (other_nth[after] > other_nth[before])
                       & (at[after] <= end[before]) & (other_at[after] <= other_end[before]))
            breaks = np.concatenate(([0, 0], np.cumsum(~follows)))
            single = breaks[bounds[1:]] == breaks[bounds[:-1] + 1]
            if len(longest):
                start = bounds[:-1]
                whole = (at[longest[start]], np.maximum.reduceat(end[longest], start), other_at[longest[start]],
                         np.maximum.reduceat(other_end[longest], start), np.add.reduceat(alike[longest], start) / np.diff(bounds))
                rows += zip(np.flatnonzero(single), *(v[single] for v in whole))
            for k in np.flatnonzero(~single):
                own, found = longest[bounds[k]:bounds[k + 1]], []
                for chain in best_chains(nth[own].astype(np.int64), other_nth[own].astype(np.int64)):
                    chain = own[chain]
                    a, b, c, d = at[chain], np.maximum.accumulate(end[chain]), other_at[chain], np.maximum.accumulate(other_end[chain])
                    cuts = np.flatnonzero((a[1:] > b[:-1]) | (c[1:] > d[:-1])) + 1
                    parts = [(a[s], b[e - 1], c[s], d[e - 1], alike[chain[s:e]].mean()) for s, e in zip([0, *cuts], [*cuts, len(chain)])]
                    found += joined(parts, percent)
                rows += [(k, *passage) for passage in fewest(found)]
            k, *spans, share = zip(*rows) if rows else [()] * 6
            ids = [batch.column(c).take(pa.array(k, pa.int64())) for c in ("doc_id", "other_id")]
            a0, a1, b0, b1 = (pa.array(v, pa.int64()) for v in spans)
            yield pa.RecordBatch.from_arrays(
                [ids[0], a0, a1, ids[1], b0, b1, pa.array(share, pa.float64())],
                names=["doc_id", "start_word", "end_word", "other_id", "other_start", "other_end", "alike"])

    return pairs.mapInArrow(run, f"doc_id {id_type}, start_word long, end_word long, other_id {id_type}, "
                                 "other_start long, other_end long, alike double")
