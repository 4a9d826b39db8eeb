"""Landed JSON dump lines parsed into store records, with a quarantine.

A line is accepted when, after removing one leading byte-order mark, it is a
JSON object whose ``score`` is an integer (or null or absent) and whose
``at`` and ``repliedAt`` are ISO texts ``yyyy-MM-ddTHH:mm:ss`` in UTC (or null
or absent). Everything else - truncated lines, HTML error pages, ``null``,
``[]``, a score sent as a string, times sent as epoch numbers - goes to the
quarantine with its file name, line number and payload. Parsing is one
``from_json`` with a declared schema; a corrupt-record column flags values of
the wrong JSON type. Lines repeated by a twice-delivered file (same file name
and line number, identical content) count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ISO_SECONDS = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"
PAYLOAD_SCHEMA = (
    "reviewId string, userName string, content string, score int, thumbsUpCount string, "
    "reviewCreatedVersion string, at string, replyContent string, repliedAt string, appId string, "
    "lang string, country string, _corrupt string"
)
KEYS = ("file_name", "line_no")
# Strict JSON: no single-quoted strings, NaN/Infinity literals or leading zeros.
JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt", "allowSingleQuotes": "false",
                "allowNonNumericNumbers": "false", "allowNumericLeadingZeros": "false"}


def _parse_ts(c: Column) -> Column:
    """UTC timestamp of zone-less ISO text; null for null or malformed text."""
    return F.when(c.rlike(ISO_SECONDS),
                  F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit("yyyy-MM-dd'T'HH:mm:ssX")))


def _iso_ok(c: Column) -> Column:
    return c.isNull() | _parse_ts(c).isNotNull()


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parsed lines with an ``_accepted`` flag; one row per input line."""
    text = F.regexp_replace(F.col("payload"), r"^\uFEFF", "")
    parsed = lines.select(
        *KEYS, "fetched_at", "payload",
        # Inside an array with one more element, a line with anything after its object has no or another length.
        (F.json_object_keys(text).isNotNull()
         & (F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2)).alias("_object"),
        F.from_json(text, PAYLOAD_SCHEMA, JSON_OPTIONS)
        .alias("r"),
    )
    r = F.col("r")
    accepted = (F.col("_object") & r.isNotNull() & r["_corrupt"].isNull()
                & _iso_ok(r["at"]) & _iso_ok(r["repliedAt"]))
    return parsed.select(
        *KEYS, "fetched_at", "payload", F.coalesce(accepted, F.lit(False)).alias("_accepted"),
        r["reviewId"].alias("review_uid"), r["userName"].alias("user_name"), r["content"].alias("content"),
        r["score"].alias("score"), r["thumbsUpCount"].try_cast("int").alias("thumbs_up"),
        r["reviewCreatedVersion"].alias("app_version"), _parse_ts(r["at"]).alias("at"),
        r["replyContent"].alias("reply_content"), _parse_ts(r["repliedAt"]).alias("replied_at"),
        r["appId"].alias("app_id"), r["lang"].alias("lang"), r["country"].alias("country"),
    )


ACCEPTED_COLUMNS = ("file_name", "line_no", "fetched_at", "review_uid", "user_name", "content", "score",
                    "thumbs_up", "app_version", "at", "reply_content", "replied_at", "app_id", "lang", "country")


def accepted_records(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("_accepted")).select(*ACCEPTED_COLUMNS)


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col("_accepted")).select(*KEYS, "fetched_at", "payload")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no); copies of a line are identical."""
    return lines.dropDuplicates(list(KEYS))


def ingest_counts(parsed: DataFrame) -> DataFrame:
    return parsed.agg(F.count_if(F.col("_accepted")).alias("accepted"),
                      F.count_if(~F.col("_accepted")).alias("rejected"))
