"""Clean a corpus and pack it for training, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame that is
written as Parquet and read again as the next stage's documents. All but the
last return the columns of ``documents``.

All stages take whole texts of any length. A text that is null or empty is
harmless, unlike any other, uncontaminated and without personal data, so it stays
as it is until it is packed as its end token alone. Of repeated texts the document
with the smallest id stays. Further columns are kept, whatever their names. An
empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.near_duplicates import near_duplicates
from reviewlens.llm.packing import pack
from reviewlens.llm.personal_data import find_personal_data, redact
from reviewlens.llm.phrase_index import contamination
from reviewlens.llm.queries import tokenizer_json, toxicity_model
from reviewlens.llm.toxicity import severity
from reviewlens.plans.common import materialize
from reviewlens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents whose severity grade is likelier above 0 than not."""
    return _without(docs, severity(docs, toxicity_model(spark, tables_dir)).where("toxic"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group with 80 per cent equal five-word shingles."""
    return _without(docs, near_duplicates(docs).where("not kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that benchmark items make up to a twentieth or more."""
    return _without(docs, contamination(docs, read_table(spark, tables_dir, "benchmark")).where("contaminated"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind; ``n_chars`` follows the text."""
    clean = redact(docs, find_personal_data(docs))
    return clean.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else clean


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 4,096."""
    return pack(docs, tokenizer_json())


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    ids = materialize(docs.sparkSession, dropped.select("doc_id"), "dropped")
    return docs.join(ids, "doc_id", "left_anti").select(docs.columns)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
