"""Declared schemas of the datasets the jobs read and write."""

from __future__ import annotations

from pyspark.sql.types import (DateType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


STORE_RECORD_SCHEMA = _schema(
    ("ingest_seq", LongType()), ("app_id", StringType()), ("lang", StringType()), ("country", StringType()),
    ("review_uid", StringType()), ("user_name", StringType()), ("content", StringType()),
    ("score", IntegerType()), ("thumbs_up", IntegerType()), ("app_version", StringType()),
    ("at", TimestampType()), ("reply_content", StringType()), ("replied_at", TimestampType()),
    ("fetched_at", TimestampType()),
)

APPS_SCHEMA = _schema(("app_id", StringType()), ("bank", StringType()), ("source_rank", IntegerType()))

CLEAN_COLUMNS = ("review", "rating", "date", "bank", "source")
CLEAN_SCHEMA = _schema(("review", StringType()), ("rating", IntegerType()), ("date", DateType()),
                       ("bank", StringType()), ("source", StringType()))

ANALYSED_COLUMNS = ("review_id", "review", "rating", "date", "bank", "source",
                    "sentiment_label", "sentiment_score", "identified_theme")
ANALYSED_SCHEMA = _schema(
    ("review_id", LongType()), ("review", StringType()), ("rating", IntegerType()), ("date", DateType()),
    ("bank", StringType()), ("source", StringType()), ("sentiment_label", StringType()),
    ("sentiment_score", DoubleType()), ("identified_theme", StringType()),
)

BANKS_SCHEMA = _schema(("bank_id", LongType()), ("bank_name", StringType()), ("app_name", StringType()))

REVIEW_FACT_COLUMNS = ("review_id", "bank_id", "review_text", "rating", "review_date", "sentiment_label",
                       "sentiment_score", "identified_theme", "source")
REVIEWS_SCHEMA = _schema(
    ("review_id", LongType()), ("bank_id", LongType()), ("review_text", StringType()), ("rating", IntegerType()),
    ("review_date", DateType()), ("sentiment_label", StringType()), ("sentiment_score", DoubleType()),
    ("identified_theme", StringType()), ("source", StringType()),
)

PARSED_RECORD_SCHEMA = _schema(
    ("file_name", StringType()), ("line_no", LongType()), ("fetched_at", TimestampType()),
    ("review_uid", StringType()), ("user_name", StringType()), ("content", StringType()),
    ("score", IntegerType()), ("thumbs_up", IntegerType()), ("app_version", StringType()),
    ("at", TimestampType()), ("reply_content", StringType()), ("replied_at", TimestampType()),
    ("app_id", StringType()), ("lang", StringType()), ("country", StringType()),
)

# Column length limits of the warehouse tables (code points).
LENGTH_LIMITS = {
    "reviews": {"sentiment_label": 50, "identified_theme": 100, "source": 100},
    "banks": {"bank_name": 255, "app_name": 255},
}
