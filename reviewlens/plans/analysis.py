"""The enrichment stage: clean reviews to the nine-column analysed dataset."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators import reports, sentiment, themes
from reviewlens.operators.ids import assign_dense_ids
from reviewlens.plans import cleaning as cleaning_plans
from reviewlens.plans.common import bucketed_table, current_datasets, load
from reviewlens.plans.text import keywords_from
from reviewlens.schemas import ANALYSED_COLUMNS


@dataclass
class AnalysisResult:
    analysed: DataFrame       # the stored nine-column dataset
    coverage: DataFrame       # labelled share
    keywords: DataFrame       # top 10 TF-IDF keywords per bank


def analyse(spark: SparkSession, clean: DataFrame, lexicon: DataFrame, modifiers: DataFrame,
            taxonomy: DataFrame, stop_words: DataFrame, lemmas: DataFrame, order_col: str = "ingest_seq",
            preset: str = "script") -> AnalysisResult:
    """Number clean rows 1..N in ``order_col`` order, score, label and theme them, save.

    ``clean`` should be a stored (materialised) clean dataset: the dense ids
    take one small aggregate over it first. The analysed dataset, the
    sentiment coverage and the keywords per bank replace those of an earlier
    run in one step.
    """
    rows = clean.dropna(subset=["review", "rating"])
    with_ids = assign_dense_ids(rows, order_col, "review_id")
    # Store the numbered, themed rows once, bucketed by id: sentiment reads
    # them in two branches (words and the join back), both without a shuffle.
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table, themed = bucketed_table(spark, themes.assign_theme(with_ids, taxonomy, preset), "review_id",
                                   buckets, "themed")
    store = current_datasets(spark)
    try:
        scored = sentiment.add_sentiment(themed, lexicon, modifiers, partitioned=True)
        written = {"analysed": store.write("analysed", scored.select(*ANALYSED_COLUMNS))}
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
    stored = store.read_folder(written["analysed"])
    written["sentiment-coverage"] = store.write("sentiment-coverage", reports.label_coverage(stored))
    written["keywords"] = store.write("keywords", keywords_from(spark, stored, stop_words, lemmas, 10))
    store.publish(written)
    return AnalysisResult(*map(store.read_folder, written.values()))


def analyse_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the store dump, then enrich it into the analysed dataset (returned)."""
    clean = cleaning_plans.clean_reviews(spark, tables_dir)
    result = analyse(spark, clean, load(spark, tables_dir, "lexicon"), load(spark, tables_dir, "modifiers"),
                     load(spark, tables_dir, "taxonomy"), load(spark, tables_dir, "stop_words"),
                     load(spark, tables_dir, "lemmas"))
    return result.analysed
