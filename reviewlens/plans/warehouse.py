"""Warehouse jobs: rebuild, upsert, load and verify the bank/review tables.

Query functions that change tables work on a new warehouse folder in the
shared work area, seeded from the stored tables of ``tables_dir``, so the
stored inputs are never modified.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import reports
from reviewlens.operators import warehouse as wh
from reviewlens.plans.common import load, materialize
from reviewlens.session import fresh_dir
from reviewlens.sources import csv_io
from reviewlens.sources.warehouse import Warehouse


@dataclass
class LoadResult:
    reviews: DataFrame
    inserted: int
    skipped: DataFrame
    checks: dict[str, DataFrame]


def seeded_warehouse(spark: SparkSession, tables_dir: str) -> Warehouse:
    """A new warehouse holding copies of the stored ``banks`` and ``reviews`` tables."""
    store = Warehouse(spark, fresh_dir(spark, "warehouse"))
    store.save({name: load(spark, tables_dir, name) for name in ("banks", "reviews")})
    return store


def verification_checks(store: Warehouse) -> dict[str, DataFrame]:
    banks, reviews = store.read("banks"), store.read("reviews")
    return {
        "verify_review_counts": wh.verify_review_counts(banks, reviews),
        "verify_avg_rating": wh.verify_avg_rating(banks, reviews),
        "sentiment_distribution": reports.label_distribution(reviews),
        "verify_nulls": wh.verify_nulls(reviews),
    }


def append_reviews(store: Warehouse, analysed: DataFrame, fail_on_violation: bool = False) -> LoadResult:
    """Append prepared fact rows with ids after the stored maximum.

    The inserted row count, the skipped rows of unknown banks and the four
    verification checks are computed and stored in the work folder as well.
    """
    last = store.read("reviews").agg(F.max("review_id")).first()[0] or 0
    return _load(store, analysed, store.read("banks"), int(last) + 1, fail_on_violation)


def rebuild(store: Warehouse, apps: DataFrame, analysed: DataFrame) -> LoadResult:
    """Full refresh: both tables anew, with banks from the registry and reviews numbered 1..N.

    The stored tables stay in place until the new ones are complete.
    """
    banks = materialize(apps.sparkSession, wh.new_banks(apps), "new-banks")
    return _load(store, analysed, banks, 1, replace_all=True)


def _load(store: Warehouse, analysed: DataFrame, banks: DataFrame, start: int, fail_on_violation: bool = False,
          replace_all: bool = False) -> LoadResult:
    spark, inserted = analysed.sparkSession, Observation()
    facts = wh.renumber_facts(wh.prepare_fact_rows(analysed, banks), start)
    if fail_on_violation:
        bad = wh.check_constraints(banks, facts).limit(1).collect()
        if bad:
            raise ValueError(f"fact rows break the schema rules, for example {bad[0].asDict()}")
    facts = facts.observe(inserted, F.count("*").alias("inserted_count"))
    if replace_all:
        store.save(replaced={"banks": banks, "reviews": facts})
    else:
        store.save(appended={"reviews": facts})
    count = inserted.get["inserted_count"]
    materialize(spark, spark.range(1).select(F.lit(count).cast("long").alias("inserted_count")), "inserted-count")
    skipped = materialize(spark, wh.skipped_rows(analysed, banks), "skipped-reviews")
    checks = {name: materialize(spark, check, name) for name, check in verification_checks(store).items()}
    return LoadResult(store.read("reviews"), count, skipped, checks)


def rebuild_from_first(store: Warehouse, apps: DataFrame, paths: list[str]) -> LoadResult:
    """Rebuild the warehouse from the first CSV dataset of ``paths`` that exists.

    Rows that lack a text or rating are loaded too. A dataset without review
    ids (a clean one) is numbered as read. Without any dataset this raises
    ``NoDataFound`` and leaves the warehouse as it is.
    """
    spark = apps.sparkSession
    rows, path = csv_io.read_first_available(
        spark, paths, lambda spark, path: csv_io.read_reviews_csv(spark, path, required=()))
    if rows is None:
        raise csv_io.NoDataFound(f"no data file found: {', '.join(paths)}")
    if "review_id" not in rows.columns:
        rows = rows.withColumn("review_id", F.monotonically_increasing_id())
    return rebuild(store, apps, materialize(spark, rows, "to-load"))


def read_review_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored reviews with the bank name of their bank id."""
    return wh.reviews_with_bank_name(load(spark, tables_dir, "reviews"), load(spark, tables_dir, "banks"))


def prepare_fact_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analysed reviews of known banks as warehouse fact rows (analysed id kept)."""
    return wh.prepare_fact_rows(load(spark, tables_dir, "analysed_reviews"), load(spark, tables_dir, "banks"))


def resolve_bank_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each analysed review with its stored bank id and whether it would load."""
    out = wh.resolve_bank_id(load(spark, tables_dir, "analysed_reviews").select("review_id", "bank"),
                             load(spark, tables_dir, "banks"))
    return out.select("review_id", "bank", F.col("bank_id").cast("bigint"), "loaded")


def load_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the analysed reviews to a copy of the stored review table."""
    store = seeded_warehouse(spark, tables_dir)
    return append_reviews(store, load(spark, tables_dir, "analysed_reviews")).reviews


def check_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every broken schema rule in the stored tables."""
    return wh.check_constraints(load(spark, tables_dir, "banks"), load(spark, tables_dir, "reviews"))


def upsert_banks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert registry banks missing from a copy of the stored bank table."""
    store = Warehouse(spark, fresh_dir(spark, "warehouse"))
    store.save({"banks": load(spark, tables_dir, "banks")})
    store.save(appended={"banks": wh.banks_to_insert(store.read("banks"), load(spark, tables_dir, "apps"))})
    return store.read("banks")


def orphan_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored reviews whose bank id matches no stored bank."""
    return wh.orphan_reviews(load(spark, tables_dir, "reviews"), load(spark, tables_dir, "banks"))


def verify_review_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored reviews per stored bank, zero for banks without reviews, largest first."""
    return wh.verify_review_counts(load(spark, tables_dir, "banks"), load(spark, tables_dir, "reviews"))


def verify_avg_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact mean stored rating per stored bank to 2 places, nulls first, highest first."""
    return wh.verify_avg_rating(load(spark, tables_dir, "banks"), load(spark, tables_dir, "reviews"))


def verify_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null counts of review text, rating and sentiment label in the stored review table."""
    return wh.verify_nulls(load(spark, tables_dir, "reviews"))


def load_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full refresh from the registry and the analysed reviews; returns the new review table."""
    store = Warehouse(spark, fresh_dir(spark, "warehouse"))
    return rebuild(store, load(spark, tables_dir, "apps"), load(spark, tables_dir, "analysed_reviews")).reviews
