"""What reviewers say about a release or a theme, from scored texts."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.text import WHITE_SPACE, has_visible_char
from reviewlens.operators.themes import load_taxonomy

# A sentence ends after '.', '!' or '?' before white space, and at a line end.
SENTENCE_END = rf"(?<=[.!?]){WHITE_SPACE}+|[\r\n]+"


def theme_sentences(reviews: DataFrame, taxonomy: DataFrame, preset: str = "script") -> DataFrame:
    """Sentences that mention a theme: ``id, bank, rating, sentence, themes``.

    ``id`` is the struct of the review's id and the sentence's place. A
    sentence mentions each theme of which it contains a keyword, in any case.
    """
    themes = load_taxonomy(taxonomy, preset)
    sentences = reviews.select("review_id", "bank", "rating", F.posexplode(F.split("review", SENTENCE_END)).alias(
        "place", "sentence")).where(has_visible_char(F.col("sentence"))).withColumn("low", F.lower("sentence"))
    named = [F.when(reduce(or_, (F.col("low").contains(k) for k in words)), F.lit(theme)) for theme, words in themes]
    found = F.array_compact(F.array(*named)) if named else F.array().cast("array<string>")
    return sentences.select(F.struct("review_id", "place").alias("id"), "bank", "rating", "sentence",
                            found.alias("themes")).where(F.size("themes") > 0)


def drivers_and_pain_points(scored: DataFrame) -> DataFrame:
    """How each bank's reviewers speak of each theme, from scored :func:`theme_sentences`.

    Sentences are first summed per review, so a review's rating counts once.
    """
    reviews = scored.select("id.review_id", "bank", "rating", "sentiment_score", F.explode("themes").alias("theme")) \
        .groupBy("bank", "theme", "review_id").agg(
            F.count("*").alias("n"), F.sum("sentiment_score").alias("total"), F.max("rating").alias("rating"))
    out = reviews.groupBy("bank", "theme").agg(
        F.sum("n").alias("mention_count"), F.count("*").alias("review_count"), F.avg("rating").alias("mean_rating"),
        (F.sum("total") / F.sum("n")).alias("mean_sentiment"))
    return out.withColumn("role", F.when(F.col("mean_sentiment") >= 0.05, "driver")
                          .when(F.col("mean_sentiment") <= -0.05, "pain point").otherwise("mixed"))


def release_sentiment(scored: DataFrame) -> DataFrame:
    """Reviews, mean rating and mean sentiment per bank and app version."""
    return scored.groupBy("bank", "app_version").agg(
        F.count("*").alias("review_count"), F.avg("rating").alias("mean_rating"),
        F.avg("sentiment_score").alias("mean_sentiment"))
