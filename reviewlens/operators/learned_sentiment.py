"""Sentiment learnt from star ratings, for any language.

A lexicon only reads the language it was written for. Stars come with every
review, so a naive Bayes classifier learns from them which words go with happy
and unhappy reviewers. Training is one pass that sums word counts per label.

A review is judged by a model that has not seen its text: reviews are dealt
into folds by their text, and each fold is judged by a model of the others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, SQLTransformer, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 3
FEATURES = 2 ** 18
# Runs of letters, marks and digits of any script, and each two neighbours.
WORDS = r"SELECT *, regexp_extract_all(lower(coalesce(review, '')), '[\\p{L}\\p{M}\\p{N}]+', 0) AS _words FROM __THIS__"
TERMS = ("SELECT *, concat(_words, transform(slice(_words, 2, size(_words)), (word, i) -> concat(_words[i], ' ', word)))"
         " AS _terms FROM __THIS__")


def star_label(rating: str | Column) -> Column:
    """positive for four stars or more, negative for two or fewer, else neutral."""
    rating = F.col(rating) if isinstance(rating, str) else rating
    return F.when(rating >= 4, "positive").when(rating <= 2, "negative").otherwise("neutral")


def train(rows: DataFrame) -> PipelineModel:
    """Learn ``star_label`` from ``review``.

    The model adds ``predicted_label`` to any table with a ``review`` column;
    a text without known words gets the most frequent label.
    """
    terms = PipelineModel([SQLTransformer(statement=WORDS), SQLTransformer(statement=TERMS),
                           HashingTF(inputCol="_terms", outputCol="_features", numFeatures=FEATURES, binary=True)])
    labels = StringIndexer(inputCol="star_label", outputCol="_label").fit(rows)
    bayes = NaiveBayes(featuresCol="_features", labelCol="_label", predictionCol="_predicted",
                       probabilityCol="", rawPredictionCol="").fit(labels.transform(terms.transform(rows)))
    names = IndexToString(inputCol="_predicted", outputCol="predicted_label", labels=labels.labels)
    return PipelineModel([terms, bayes, names])


def judge(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with ``predicted_label``."""
    return model.transform(rows).select(*rows.columns, "predicted_label")


def judge_unseen(rows: DataFrame, folds: int = FOLDS) -> DataFrame:
    """``rows(review, star_label)`` with a ``predicted_label`` from a model that has not seen the text.

    ``rows`` is read several times, so it should be a stored table. Where
    all other folds are empty there is nothing to learn from, and the label is
    ``neutral``.
    """
    fold = F.pmod(F.xxhash64("review"), F.lit(folds))
    parts = []
    for k in range(folds):
        own, others = rows.where(fold == k), rows.where(fold != k)
        parts.append(judge(train(others), own) if others.limit(1).count() else
                     own.withColumn("predicted_label", F.lit("neutral")))
    return reduce(DataFrame.unionByName, parts)


def accuracy(judged: DataFrame, *groups: str) -> DataFrame:
    """Share of right predictions per group, beside the share of the group's most common label."""
    counts = judged.groupBy(*groups, "star_label").agg(
        F.count("*").alias("n"), F.count_if(F.col("star_label") == F.col("predicted_label")).alias("right"))
    return counts.groupBy(*groups).agg(
        F.sum("n").alias("review_count"), (F.sum("right") / F.sum("n")).alias("right_share"),
        (F.max("n") / F.sum("n")).alias("most_common_share"))
