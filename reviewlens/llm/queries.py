"""The corpus operators over the tables of a folder, with production settings.

Every function takes ``(spark, tables_dir)``, reads whole tables and returns a
DataFrame with one row per result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.embedding_duplicates import embedding_duplicates
from reviewlens.llm.licenses import NOTICES, scan_licenses
from reviewlens.llm.near_duplicates import near_duplicates
from reviewlens.llm.nearest_vectors import nearest_vectors
from reviewlens.llm.packing import pack
from reviewlens.llm.personal_data import KINDS, find_personal_data
from reviewlens.llm.phrase_index import contamination
from reviewlens.llm.shared_passages import shared_passages
from reviewlens.llm.toxicity import SeverityModel, fit_severity, severity
from reviewlens.llm.vector_codes import compress_vectors
from reviewlens.llm.whitening import whiten
from reviewlens.llm.wordpiece_counts import token_counts
from reviewlens.sources.tables import read_table


def tokenizer_json(folder: str | None = None) -> str:
    """The lower-casing word tokenizer of ``folder``, by default ``$TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def toxicity_model(spark: SparkSession, tables_dir: str) -> SeverityModel:
    """Severity grades learnt from the ``labels`` table: 0 harmless, 1 toxic, 2 toxic in three words or more."""
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("toxic").alias("grade"))
    return fit_severity(read_table(spark, tables_dir, "documents"), labels, severe_words=3)


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of each document.

    Columns ``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans,
    n_by_context``. The counts and the digest cover the fixed formats,
    ``spans`` also what was found by context; spans read ``kind:start:end``.
    """
    found = find_personal_data(read_table(spark, tables_dir, "documents"))
    text = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.expr(f"cast(size(filter(base, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(text("base"), 256).alias("base_sha256"), text("spans").alias("spans"),
                        (F.size("spans") - F.size("base")).cast("long").alias("n_by_context"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in each document, by windows of 13 words.

    Columns ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``.
    """
    found = contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of each document by 80 per cent equal two-word shingles.

    Columns ``doc_id, n_shingles, component_id, kept``.
    """
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=2, percent=80)


def toxicity_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity of every document, fitted on the labelled ones.

    Columns ``doc_id, expected_severity, toxic``.
    """
    return severity(read_table(spark, tables_dir, "documents"), toxicity_model(spark, tables_dir))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of documents in training sequences of at most 4,096 tokens.

    Columns ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``.
    """
    return pack(read_table(spark, tables_dir, "documents"), tokenizer_json(), controls_as_text=False).drop("ids")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents share, exactly or with small edits.

    Columns ``doc_id, start_word, end_word, other_id, other_start, other_end, alike``.
    """
    return shared_passages(read_table(spark, tables_dir, "documents"))


def nearest_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth one, among all others.

    Columns ``query_id, rank, vec_id, score``.
    """
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Greedy word-piece tokens of every document: ``doc_id, n_words, n_tokens``."""
    return token_counts(read_table(spark, tables_dir, "documents"), tokenizer_json())


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in every document: ``doc_id, license_id, matched, place``."""
    templates = spark.createDataFrame(NOTICES, "license_id string, text string")
    return scan_licenses(read_table(spark, tables_dir, "documents"), templates)


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings of equal label with a cosine of 0.98 or more.

    Columns ``vec_id, n_links, component_id, kept``.
    """
    return embedding_duplicates(read_table(spark, tables_dir, "embeddings"))


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of 16 bytes for all embeddings, and how far they are off.

    Columns ``vec_id, code, error, label_error, codebooks_sha256``.
    """
    return compress_vectors(read_table(spark, tables_dir, "embeddings"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings on their 16 leading principal components, scaled to unit variance.

    Columns ``vec_id, component, n, deviation, whitened, explained, identity_error``.
    """
    return whiten(read_table(spark, tables_dir, "embeddings")).withColumn("deviation", F.col("deviation").cast("long"))
