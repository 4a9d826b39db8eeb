"""Rule-based lexicon sentiment (the VADER method) as a relational job.

Hutto and Gilbert, "VADER: A Parsimonious Rule-based Model for Sentiment
Analysis of Social Media Text", ICWSM 2014. The lexicon ``(token, valence)``
and the modifier list ``(token, kind)`` with kinds ``increment``,
``decrement`` and ``negation`` are input tables.

Plan, with no Python in the hot path:

1. Reviews are hash-partitioned by id once; every later step stays inside
   those partitions, including the final join back to the reviews.
2. Each review is split on white space and exploded to one row per word;
   one-character words are dropped and one punctuation mark or run from the
   list below is stripped off either end of a word (code-generated columns).
3. One broadcast join attaches each word's lexicon valence (null when absent).
4. A window over each review's words, in text order, gives every word its
   three previous and one next word (``lag``/``lead``), their lexicon
   membership, the review's all-caps mix and the position of its first "but".
5. Each sentiment-bearing word gets its valence from that context: all-caps
   emphasis, boosters scaled by distance, negation (a negation word or any
   word containing "n't"), the "never so/this" and "least" rules and "kind of".
6. Per review, a repeated word takes the valence of its first occurrence;
   hits before the first "but" count half and hits after it one and a half
   times. Then '!' and '?' emphasis is added and the sum is normalised:
   ``compound = s / sqrt(s*s + 15)``, kept to 4 decimals.

An optional idiom table ``(phrase, valence)`` gives phrases a valence of their
own: where one occurs, its words count as a single word with that valence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.columns import round_half_even
from reviewlens.functions.sizing import broadcast_if_small, collect_bounded
from reviewlens.functions.text import (ASCII_PUNCTUATION, NOT_ASCII_PUNCTUATION, WHITE_SPACE, count_char,
                                       is_upper)

# Method constants: booster step, all-caps step, negation factor, normaliser.
BOOSTER_INCREMENT = 0.293
BOOSTER_DECREMENT = -0.293
CAPS_INCREMENT = 0.733
NEGATION_SCALAR = -0.74
NORMALIZE_ALPHA = 15.0
# Punctuation marks stripped from either end of a word.
PUNCTUATION_MARKS = (".", "!", "?", ",", ";", ":", "-", "'", '"',
                     "!!", "!!!", "??", "???", "?!?", "!?!", "?!?!", "!?!?")
MAX_MODIFIERS = 100_000


def label_column(score: Column, pos: float = 0.05, neg: float = -0.05) -> Column:
    """positive at >= 0.05, negative at <= -0.05, else neutral; null/NaN neutral."""
    return (F.when(score.isNull() | F.isnan(score), F.lit("neutral"))
            .when(score >= pos, F.lit("positive"))
            .when(score <= neg, F.lit("negative"))
            .otherwise(F.lit("neutral")))


_LEAD = f"^({ASCII_PUNCTUATION}+){NOT_ASCII_PUNCTUATION}{{2,}}$"
_TRAIL = f"^{NOT_ASCII_PUNCTUATION}{{2,}}({ASCII_PUNCTUATION}+)$"


def strip_word(w: Column) -> Column:
    """Drop one listed punctuation mark or run from the start or end of a word."""
    lead = F.regexp_extract(w, _LEAD, 1)
    trail = F.regexp_extract(w, _TRAIL, 1)
    return (F.when(lead.isin(*PUNCTUATION_MARKS), F.substr(w, F.length(lead) + 1, F.length(w)))
            .when(trail.isin(*PUNCTUATION_MARKS), F.substr(w, F.lit(1), F.length(w) - F.length(trail)))
            .otherwise(w))


def _modifier_sets(modifiers: DataFrame) -> dict[str, list[str]]:
    rows = collect_bounded(modifiers.select(F.lower("token").alias("token"), "kind").distinct(),
                           MAX_MODIFIERS, "modifier list")
    sets: dict[str, list[str]] = {"increment": [], "decrement": [], "negation": []}
    for r in rows:
        sets.setdefault(r["kind"], []).append(r["token"])
    return {k: sorted(v) for k, v in sets.items()}


def _in(c: Column, values: list[str]) -> Column:
    return c.isin(*values) if values else F.lit(False)


def _scalar(prev_lower: Column, prev_up: Column, v: Column, cap_diff: Column,
            incr: list[str], decr: list[str]) -> Column:
    base = (F.when(_in(prev_lower, incr), F.lit(BOOSTER_INCREMENT))
            .when(_in(prev_lower, decr), F.lit(BOOSTER_DECREMENT)).otherwise(F.lit(0.0)))
    base = F.when(v < 0, -base).otherwise(base)
    boosted = _in(prev_lower, incr) | _in(prev_lower, decr)
    return F.when(boosted & prev_up & cap_diff,
                  F.when(v > 0, base + F.lit(CAPS_INCREMENT)).otherwise(base - F.lit(CAPS_INCREMENT))
                  ).otherwise(base)


def _negated(word: Column, negations: list[str]) -> Column:
    low = F.lower(word)
    return F.coalesce(_in(low, negations) | low.contains("n't"), F.lit(False))


def merge_idioms(words: DataFrame, idioms: DataFrame) -> DataFrame:
    """Turn the words of each idiom into one word with the idiom's valence.

    Of the idioms that begin at a word the longest counts; one that begins
    inside another is ignored. Works in the words' own partitions.
    """
    phrases = idioms.select(F.lower("phrase").alias("phrase"), "valence").withColumn("parts", F.split("phrase", " "))
    longest = phrases.agg(F.max(F.size("parts"))).first()[0]
    if not longest:
        return words
    starts = phrases.groupBy(F.element_at("parts", 1).alias("lt")).agg(F.sort_array(F.collect_list(
        F.struct(F.size("parts").alias("n"), "parts", "phrase", "valence")), asc=False).alias("idioms"))
    order = Window.partitionBy("_id").orderBy("rp")
    found = (words.withColumn("ahead", F.collect_list("lt").over(order.rowsBetween(0, longest - 1)))
             .withColumn("at", F.row_number().over(order))
             .join(broadcast_if_small(starts, bound=idioms), "lt", "left")
             .withColumn("idiom", F.get(F.filter(
                 "idioms", lambda i: F.slice("ahead", F.lit(1), i["n"]) == i["parts"]), F.lit(0))))
    taken = F.coalesce(F.max(F.col("at") + F.col("idiom.n")).over(
        order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    apart = found.withColumn("taken", taken).withColumn("idiom", F.when(F.expr("taken <= at"), F.col("idiom")))
    return apart.withColumn("taken", taken).where("taken <= at").select(
        "_id", "rp", F.coalesce("idiom.phrase", "tok").alias("tok"), F.coalesce("idiom.phrase", "lt").alias("lt"),
        "upc", F.coalesce("idiom.valence", "valence").alias("valence"))


def hit_sums(df: DataFrame, lexicon: DataFrame, modifiers: DataFrame,
             id_col: str = "review_id", text_col: str = "review", idioms: DataFrame | None = None) -> DataFrame:
    """``(_id, _s)``: the summed valence of each review that has lexicon hits.

    ``df`` should already be partitioned by ``id_col`` (see ``add_sentiment``).
    """
    mods = _modifier_sets(modifiers)
    incr, decr, negs = mods.get("increment", []), mods.get("decrement", []), mods.get("negation", [])
    boosters = sorted(set(incr) | set(decr))

    pieces = df.select(F.col(id_col).alias("_id"),
                       F.posexplode(F.split(F.coalesce(F.col(text_col), F.lit("")), f"{WHITE_SPACE}+"))
                       .alias("rp", "raw"))
    words = pieces.where(F.length("raw") > 1).select("_id", "rp", strip_word(F.col("raw")).alias("tok"))
    words = words.select("_id", "rp", "tok", F.lower("tok").alias("lt"), is_upper(F.col("tok")).alias("upc"))
    lex = broadcast_if_small(lexicon.select(F.lower("token").alias("lt"), "valence")
                             .groupBy("lt").agg(F.first("valence").alias("valence")), bound=lexicon)
    words = words.join(lex, "lt", "left")
    if idioms is not None:
        words = merge_idioms(words, idioms)

    order = Window.partitionBy("_id").orderBy("rp")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ctx = words.select(
        "_id", "rp", "tok", "lt", "upc", "valence",
        *[F.lag("tok", k).over(order).alias(f"p{k}") for k in (1, 2, 3)],
        *[F.lag("lt", k).over(order).alias(f"lp{k}") for k in (1, 2, 3)],
        *[F.lag("upc", k).over(order).alias(f"up{k}") for k in (1, 2, 3)],
        *[F.lag(F.col("valence").isNotNull(), k).over(order).alias(f"inlex{k}") for k in (1, 2, 3)],
        F.lead("lt", 1).over(order).alias("ln1"),
        F.sum(F.col("upc").cast("int")).over(whole).alias("_n_up"),
        F.count(F.lit(1)).over(whole).alias("_n_words"),
        F.min(F.when(F.col("lt") == "but", F.col("rp"))).over(whole).alias("but_at"),
    )
    hits = ctx.where(F.col("valence").isNotNull())
    if boosters:
        hits = hits.where(~F.col("lt").isin(*boosters))

    cap = (F.col("_n_up") > 0) & (F.col("_n_up") < F.col("_n_words"))
    v = F.col("valence")
    v = F.when(F.col("upc") & cap, F.when(v > 0, v + F.lit(CAPS_INCREMENT)).otherwise(v - F.lit(CAPS_INCREMENT))
               ).otherwise(v)
    hits = hits.withColumn("_v0", v)
    so_this = ("so", "this")
    cur = "_v0"
    for k in (1, 2, 3):
        vk = F.col(cur)
        s = _scalar(F.col(f"lp{k}"), F.coalesce(F.col(f"up{k}"), F.lit(False)), vk, cap, incr, decr)
        if k == 2:
            s = s * F.lit(0.95)
        if k == 3:
            s = s * F.lit(0.9)
        nv = vk + s
        if k == 1:
            nv = F.when(_negated(F.col("p1"), negs), nv * F.lit(NEGATION_SCALAR)).otherwise(nv)
        elif k == 2:
            nv = (F.when((F.col("p2") == "never") & F.col("p1").isin(*so_this), nv * F.lit(1.5))
                  .when(_negated(F.col("p2"), negs), nv * F.lit(NEGATION_SCALAR)).otherwise(nv))
        else:
            nv = (F.when(F.coalesce(((F.col("p3") == "never") & F.col("p2").isin(*so_this))
                                    | F.col("p1").isin(*so_this), F.lit(False)), nv * F.lit(1.25))
                  .when(_negated(F.col("p3"), negs), nv * F.lit(NEGATION_SCALAR)).otherwise(nv))
        # A previous word exists (lag is not null) and is not itself in the lexicon.
        applies = F.col(f"p{k}").isNotNull() & ~F.col(f"inlex{k}")
        hits = hits.withColumn(f"_v{k}", F.when(applies, nv).otherwise(vk))
        cur = f"_v{k}"
    vk = F.col(cur)
    least = F.coalesce((F.col("lp1") == "least") & ~F.col("inlex1"), F.lit(False))
    vk = (F.when(F.col("p2").isNotNull() & least,
                 F.when((F.col("lp2") != "at") & (F.col("lp2") != "very"), vk * F.lit(NEGATION_SCALAR)).otherwise(vk))
          .when(least, vk * F.lit(NEGATION_SCALAR)).otherwise(vk))
    kind_of = (F.col("lt") == "kind") & F.coalesce(F.col("ln1") == "of", F.lit(False))
    hits = hits.withColumn("_v", F.when(kind_of, F.lit(0.0)).otherwise(vk))
    but_w = (F.when(F.col("but_at").isNull(), F.lit(1.0))
             .when(F.col("rp") < F.col("but_at"), F.lit(0.5))
             .when(F.col("rp") > F.col("but_at"), F.lit(1.5)).otherwise(F.lit(1.0)))
    per_word = hits.groupBy("_id", "tok").agg(
        F.min_by("_v", "rp").alias("_v"), F.sum(but_w).alias("_w"))
    return per_word.groupBy("_id").agg(F.sum(F.col("_v") * F.col("_w")).alias("_s"))


def compound_column(summed: Column, text: Column) -> Column:
    """Add '!' and '?' emphasis to the summed valence, normalise, keep 4 decimals."""
    s = F.coalesce(summed, F.lit(0.0))
    bangs = F.least(count_char(text, "!"), F.lit(4)) * F.lit(0.292)
    qm = count_char(text, "?")
    qmarks = F.when(qm > 1, F.when(qm <= 3, qm * F.lit(0.18)).otherwise(F.lit(0.96))).otherwise(F.lit(0.0))
    amp = F.coalesce(bangs + qmarks, F.lit(0.0))
    s2 = F.when(s > 0, s + amp).when(s < 0, s - amp).otherwise(s)
    compound = s2 / F.sqrt(s2 * s2 + F.lit(NORMALIZE_ALPHA))
    compound = F.least(F.greatest(compound, F.lit(-1.0)), F.lit(1.0))
    return F.when(text.isNull(), F.lit(0.0)).otherwise(round_half_even(compound, 4))


def add_sentiment(df: DataFrame, lexicon: DataFrame, modifiers: DataFrame,
                  id_col: str = "review_id", text_col: str = "review", partitioned: bool = False,
                  idioms: DataFrame | None = None) -> DataFrame:
    """``df`` with ``sentiment_score`` and ``sentiment_label`` added.

    ``id_col`` must be unique. Reviews without hits score 0.0. Pass
    ``partitioned=True`` when ``df`` is already hash-partitioned by ``id_col``
    (for example a table bucketed by it) to skip the repartition.
    """
    parted = df if partitioned else df.repartition(id_col)
    sums = hit_sums(parted, lexicon, modifiers, id_col, text_col, idioms).withColumnRenamed("_id", id_col)
    score = compound_column(F.col("_s"), F.col(text_col))
    return (parted.join(sums, id_col, "left").withColumn("sentiment_score", score).drop("_s")
            .withColumn("sentiment_label", label_column(F.col("sentiment_score"))))


def review_scores(df: DataFrame, lexicon: DataFrame, modifiers: DataFrame,
                  id_col: str = "review_id", text_col: str = "review") -> DataFrame:
    """``(id, sentiment_score)`` for every row of ``df``; null text scores 0.0."""
    return add_sentiment(df.select(id_col, text_col), lexicon, modifiers, id_col, text_col).select(
        id_col, "sentiment_score")
