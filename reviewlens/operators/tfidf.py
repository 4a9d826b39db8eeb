"""Per-bank TF-IDF keywords as grouped aggregations.

For each bank separately (one plan for all banks, never a loop):

1. Terms of a document: lower-case, take maximal runs of two or more letters,
   digits or underscores, drop keyword stop words, then the remaining words
   (unigrams) and each consecutive pair of them (bigrams; a pair can span a
   removed stop word).
2. Vocabulary: the ``max_features`` terms with the highest total count in the
   bank, ties by term. The per-bank top-k runs as a window limit, which Spark
   applies partially before the shuffle, so a big bank never sends all its
   distinct terms to one task.
3. ``idf = ln((1 + n) / (1 + df)) + 1`` with ``n`` the bank's documents
   (including those with no vocabulary term) and ``df`` the documents that
   contain the term; ``w = tf * idf``, L2-normalised per document over the
   vocabulary terms only.
4. A keyword's score is the sum of its weights over the bank's documents.

The terms of a document are counted within its row, and its weights are worked
out there too, from its group's vocabulary of at most ``max_features`` terms,
which is broadcast after a size check. So documents are never shuffled; only the
counts per group and term are, after partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.sizing import DEFAULT_MAX_BROADCAST_ROWS, is_small
from reviewlens.functions.text import WORD_RUN, has_visible_char

MAX_FEATURES = 50
TOP_N = 10


def words_column(text: Column, stops: list[str]) -> Column:
    """Lower-cased word runs of ``text`` without keyword stop words."""
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD_RUN), 0)
    return F.filter(words, lambda w: ~w.isin(*stops)) if stops else words


def terms_column(words: Column) -> Column:
    """Unigrams then bigrams (consecutive pairs) of a word array column."""
    pairs = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))),
        lambda w, i: F.concat_ws(" ", w, F.get(words, i + 1)))
    return F.concat(words, pairs)


def count_terms(docs: DataFrame, stops: list[str], group_col: str = "bank", doc_col: str = "review_id",
                text_col: str = "text") -> DataFrame:
    """``group, doc, _terms``: each document's distinct terms with their number, as structs ``term, tf``."""
    words = docs.select(group_col, doc_col, words_column(F.col(text_col), stops).alias("_words"))
    # Each step has a column of its own, so that none is worked out again for every term. For the same
    # reason these lists are exploded as outer ones: else a filter on their size would repeat all steps.
    ordered = words.select(group_col, doc_col, F.sort_array(terms_column(F.col("_words"))).alias("_all"))
    distinct = ordered.withColumn("_distinct", F.array_distinct("_all"))
    # In sorted order, a term's occurrences end where the next term begins.
    start = lambda i: F.coalesce(F.array_position("_all", F.get("_distinct", i)), F.size("_all") + 1)
    return distinct.select(group_col, doc_col, F.transform("_distinct", lambda term, i: F.struct(
        term.alias("term"), (start(i + 1) - start(i)).alias("tf"))).alias("_terms"))


def vocabulary(docs: DataFrame, stops: list[str], group_col: str = "bank", doc_col: str = "review_id",
               text_col: str = "text", max_features: int = MAX_FEATURES) -> DataFrame:
    """``(group, term, total_count, position)``: the top terms by total count."""
    counted = count_terms(docs, stops, group_col, doc_col, text_col)
    return _top_terms(counted, group_col, max_features).drop("_df").orderBy(group_col, "position")


def _top_terms(counted: DataFrame, group_col: str, max_features: int) -> DataFrame:
    found = counted.select(group_col, F.explode_outer("_terms").alias("t")).where("t is not null")
    stats = found.groupBy(group_col, "t.term").agg(
        F.sum("t.tf").alias("total_count"), F.count("*").alias("_df"))
    rank = Window.partitionBy(group_col).orderBy(F.col("total_count").desc(), F.col("term").asc())
    return stats.withColumn("position", F.row_number().over(rank).cast("int")).where(F.col("position") <= max_features)


def tfidf_weights(docs: DataFrame, stops: list[str], group_col: str = "bank", doc_col: str = "review_id",
                  text_col: str = "text", max_features: int = MAX_FEATURES) -> DataFrame:
    """``(group, doc, term, weight)`` for every vocabulary term of every document.

    ``docs`` holds one row per document: the group, a unique document id and
    the text; every row counts in its group's ``n``.
    """
    return weigh_terms(count_terms(docs, stops, group_col, doc_col, text_col), group_col, doc_col, max_features)


def weigh_terms(counted: DataFrame, group_col: str = "bank", doc_col: str = "review_id",
                max_features: int = MAX_FEATURES) -> DataFrame:
    """:func:`tfidf_weights` from :func:`count_terms`, which is read three times; store it to count terms once."""
    n_docs = counted.groupBy(group_col).agg(F.count("*").alias("_n"))
    idf = F.log((F.lit(1.0) + F.col("_n")) / (F.lit(1.0) + F.col("_df"))) + F.lit(1.0)
    known = _top_terms(counted, group_col, max_features).join(n_docs, group_col).groupBy(group_col).agg(
        F.map_from_entries(F.collect_list(F.struct("term", idf.alias("idf")))).alias("_idf"))
    small = is_small(counted.select(group_col).distinct(), DEFAULT_MAX_BROADCAST_ROWS // max_features)
    raw = counted.join(F.broadcast(known) if small else known, group_col).select(
        group_col, doc_col, F.expr("transform(filter(_terms, t -> map_contains_key(_idf, t.term)), "
                                   "t -> struct(t.term as term, t.tf * _idf[t.term] as raw))").alias("_raw"))
    norm = F.expr("sqrt(aggregate(_raw, 0D, (s, t) -> s + t.raw * t.raw))")
    found = raw.select(group_col, doc_col, norm.alias("_norm"), F.explode_outer("_raw").alias("t"))
    return found.where("t is not null").select(
        group_col, doc_col, "t.term", (F.col("t.raw") / F.col("_norm")).alias("weight"))


def top_keywords(weights: DataFrame, group_col: str = "bank", top_n: int = TOP_N) -> DataFrame:
    """``(group, keyword, score, position)``: the ``top_n`` terms by summed weight."""
    scores = weights.groupBy(group_col, "term").agg(F.sum("weight").alias("score"))
    # Sums of equal weights can differ in the last bits with summation order;
    # rank on the score rounded to 9 places so ties fall back to the term.
    rank = Window.partitionBy(group_col).orderBy(F.round("score", 9).desc(), F.col("term").asc())
    return (scores.withColumn("position", F.row_number().over(rank).cast("int"))
            .where(F.col("position") <= top_n)
            .select(group_col, F.col("term").alias("keyword"), "score", "position")
            .orderBy(group_col, "position"))


def usable_documents(docs: DataFrame, group_col: str = "bank", text_col: str = "text",
                     min_docs: int = 5) -> DataFrame:
    """Documents with a non-blank text, in groups that have at least ``min_docs`` of them."""
    usable = docs.where(has_visible_char(F.col(text_col)) & F.col(group_col).isNotNull())
    if min_docs <= 1:
        return usable
    big = usable.groupBy(group_col).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_docs)
    return usable.join(big.select(group_col), group_col, "left_semi")
