"""Keeping a stored warehouse up to date without rebuilding it.

Both jobs change the stored reviews in one step at their end, so a run that
fails leaves the warehouse as it was, and running them again changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.columns import prefix_code_points
from reviewlens.functions.sizing import broadcast_if_small
from reviewlens.operators import cleaning, sentiment, themes
from reviewlens.operators import warehouse as wh
from reviewlens.plans.common import load, materialize
from reviewlens.plans.ingest import ingest
from reviewlens.plans.warehouse import seeded_warehouse
from reviewlens.schemas import CLEAN_COLUMNS, REVIEW_FACT_COLUMNS
from reviewlens.sources.warehouse import Warehouse

LANDING_ORDER = ("fetched_at", "file_name", "line_no")


@dataclass
class UpdateResult:
    appended: DataFrame      # the new rows of the review table
    counts: DataFrame        # appended_count, stored_count: clean reviews added, and those already stored
    skipped: DataFrame       # clean reviews of banks that the warehouse does not know
    quarantine: DataFrame    # dump lines that are no store records


@dataclass
class TextRules:
    """The tables by which texts are scored and themed."""
    lexicon: DataFrame
    modifiers: DataFrame
    idioms: DataFrame
    taxonomy: DataFrame

    @classmethod
    def of(cls, spark: SparkSession, tables_dir: str) -> TextRules:
        return cls(*(load(spark, tables_dir, name) for name in cls.__annotations__))

    def analyse(self, rows: DataFrame, id_col: str, text_col: str) -> DataFrame:
        """Add ``identified_theme``, ``sentiment_score`` and ``sentiment_label``."""
        themed = themes.assign_theme(rows, self.taxonomy, "script", text_col)
        return sentiment.add_sentiment(themed, self.lexicon, self.modifiers, id_col, text_col, idioms=self.idioms)


def update(store: Warehouse, lines: DataFrame, apps: DataFrame, rules: TextRules) -> UpdateResult:
    """Append the reviews of newly landed dump lines that the warehouse lacks.

    Of copies, the first landed one counts. A review is stored already when
    its bank holds the same text, as far as texts are stored (2,000 characters).
    Only the reviews that are new get a theme and a sentiment score.
    """
    spark = lines.sparkSession
    landed = ingest(spark, lines)
    # A global sort numbers the records in landing order; the numbers have gaps.
    records = materialize(spark, landed.records.select(*LANDING_ORDER, "app_id", "content", "score", "at").orderBy(
        *LANDING_ORDER).withColumn("landed", F.monotonically_increasing_id()), "landed-records")
    rows = cleaning.registered_rows(records, apps, ("landed", "content", "score", "at", "bank"))
    banks = store.read("banks").groupBy("bank_name").agg(F.min("bank_id").alias("bank_id"))
    clean = materialize(spark, wh.resolve_bank_id(cleaning.clean_reviews(rows, "landed"), banks).withColumn(
        "review_text", prefix_code_points("review", wh.MAX_TEXT)), "clean-landed")

    stored = store.read("reviews")
    known = clean.where("loaded")
    new = materialize(spark, known.join(stored.select("bank_id", "review_text").distinct(),
                                        ["bank_id", "review_text"], "left_anti"), "new-reviews")
    last = stored.agg(F.max("review_id")).first()[0] or 0
    facts = rules.analyse(new, "landed", "review").withColumnsRenamed({"landed": "review_id", "date": "review_date"})
    written = store.write("reviews", wh.renumber_facts(facts, int(last) + 1).select(*REVIEW_FACT_COLUMNS))
    store.publish(appended={"reviews": written})
    counts = new.agg(F.count("*").alias("appended_count")).join(known.agg(F.count("*").alias("known"))).select(
        "appended_count", (F.col("known") - F.col("appended_count")).alias("stored_count"))
    skipped = clean.where("not loaded").select("landed", *CLEAN_COLUMNS)
    return UpdateResult(store.read_folder(written), materialize(spark, counts, "update-counts"),
                        materialize(spark, skipped, "skipped-reviews"), landed.quarantine)


def incomplete() -> Column:
    """Whether a stored review lacks any part of its analysis."""
    return F.expr("sentiment_label is null or sentiment_score is null or isnan(sentiment_score) "
                  "or identified_theme is null")


def backfill(store: Warehouse, rules: TextRules) -> tuple[DataFrame, int]:
    """Analyse the stored reviews that were loaded without it; all others stay as they are.

    Returns the new review table and how many reviews were completed. Equal
    texts are analysed once.
    """
    reviews, completed = store.read("reviews"), Observation()
    texts = reviews.where(incomplete()).groupBy("review_text").agg(F.min("review_id").alias("text_id"))
    analysed = rules.analyse(materialize(reviews.sparkSession, texts, "texts-to-analyse"), "text_id", "review_text")
    fresh = analysed.select(F.col("review_text").alias("text"), *wh.ANALYSIS_COLUMNS)
    rest = [c for c in REVIEW_FACT_COLUMNS if c not in wh.ANALYSIS_COLUMNS]
    done = (reviews.where(incomplete()).select(*rest)
            .join(broadcast_if_small(fresh, 100_000), F.col("review_text").eqNullSafe(F.col("text")))
            .select(*REVIEW_FACT_COLUMNS).observe(completed, F.count("*").alias("completed_count")))
    store.save(replaced={"reviews": reviews.where(~incomplete()).unionByName(done)})
    return store.read("reviews"), completed.get["completed_count"]


def update_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reviews that landed dump lines add to a copy of the stored warehouse."""
    return update(seeded_warehouse(spark, tables_dir), load(spark, tables_dir, "dump_records"),
                  load(spark, tables_dir, "apps"), TextRules.of(spark, tables_dir)).appended


def backfill_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored reviews, with sentiment and theme worked out where they were missing.

    The number of completed reviews is stored in the work folder.
    """
    reviews, completed = backfill(seeded_warehouse(spark, tables_dir), TextRules.of(spark, tables_dir))
    materialize(spark, spark.range(1).select(F.lit(completed).cast("long").alias("completed_count")), "completed-count")
    return reviews
