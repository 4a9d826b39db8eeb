"""CSV datasets of clean and analysed reviews.

Reviews contain quotes, commas, tabs, CR-LF and newlines, so the writer
quotes every field that needs it and doubles inner quotes, writes a null as
an empty unquoted field and the empty string as ``""``, keeps leading and
trailing spaces, and writes dates as ``yyyy-MM-dd``; the reader honours quoted
multi-line fields. Output is a directory of UTF-8 part files (one per task),
each with its own header, written in parallel. Writing again adds a new such
directory and then lets it replace the earlier one in a single step (see
``sources.datasets``). The reader takes these datasets as well as plain CSV
files and folders, with or without a leading byte-order mark. Multi-line CSV cannot be split inside a file, which is one
more reason the jobs hand data between stages as Parquet.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.schemas import ANALYSED_COLUMNS, ANALYSED_SCHEMA, CLEAN_COLUMNS
from reviewlens.sources.datasets import Datasets

# Texts read as missing, the usual spreadsheet and dataframe markers.
NA_VALUES = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
             "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")
BOM = "\ufeff"
ROWS = "rows"

_WRITE_OPTIONS = {
    "header": "true", "quoteAll": "false", "quote": '"', "escape": '"',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd", "nullValue": "", "emptyValue": '""', "encoding": "UTF-8",
}
_READ_OPTIONS = {
    "header": "true", "multiLine": "true", "quote": '"', "escape": '"',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "inferSchema": "false", "encoding": "UTF-8", "mode": "FAILFAST",
    # Only an empty unquoted field is null; a quoted "" is the empty string.
    "nullValue": "\u0000null\u0000", "emptyValue": "",
}


def write_csv(df: DataFrame, path: str, columns: tuple[str, ...]) -> None:
    """Make ``df[columns]`` the CSV dataset at ``path``, in place of the one there."""
    store = Datasets(df.sparkSession, path)
    store.publish({ROWS: store.write(
        ROWS, df.select(*columns), lambda rows, folder: rows.write.options(**_WRITE_OPTIONS).csv(folder))})


def write_clean_csv(clean: DataFrame, path: str) -> None:
    write_csv(clean, path, CLEAN_COLUMNS)


def write_analysis_csv(analysed: DataFrame, path: str) -> None:
    write_csv(analysed, path, ANALYSED_COLUMNS)


def read_csv_strings(spark: SparkSession, path: str) -> DataFrame:
    """All columns as strings, named by the header (a leading BOM is dropped).

    A path that does not exist raises ``AnalysisException`` (PATH_NOT_FOUND).
    """
    raw = spark.read.options(**_READ_OPTIONS).csv(Datasets(spark, path).folders(ROWS) or path)
    return raw.toDF(*[c[1:] if c.startswith(BOM) else c for c in raw.columns])


def _typed(df: DataFrame, na_values: tuple[str, ...] | None) -> DataFrame:
    types = {f.name: f.dataType.simpleString() for f in ANALYSED_SCHEMA.fields}
    out = []
    for c in df.columns:
        v = F.col(c)
        if na_values:
            v = F.when(v.isin(*na_values), F.lit(None).cast("string")).otherwise(v)
        t = types.get(c, "string")
        if t in ("int", "bigint"):
            # Integers written from a column that once held nulls look like '5.0'.
            v = F.coalesce(v.try_cast(t), v.try_cast("double").try_cast(t))
        elif t == "date":
            v = v.try_cast("date")
        elif t != "string":
            v = v.try_cast(t)
        out.append(v.alias(c))
    return df.select(*out)


def read_reviews_csv(spark: SparkSession, path: str, na_values: tuple[str, ...] | None = NA_VALUES,
                     required: tuple[str, ...] = ("review", "rating")) -> DataFrame:
    """Typed review rows from a CSV dataset, without rows lacking ``required``.

    Fields whose whole text is a missing-value marker read as null; other
    texts keep every character. Columns are taken by header name.
    """
    typed = _typed(read_csv_strings(spark, path), na_values)
    present = [c for c in required if c in typed.columns]
    return typed.dropna(subset=present) if present else typed


def read_dataset(spark: SparkSession, path: str) -> DataFrame:
    """A dataset written by :func:`write_csv`, read back exactly (only the empty unquoted field is null)."""
    return _typed(read_csv_strings(spark, path), None)


class NoDataFound(Exception):
    """None of the candidate paths exists."""


def is_missing_path(err: AnalysisException) -> bool:
    cond = getattr(err, "getCondition", None) or getattr(err, "getErrorClass", None)
    name = cond() if cond else None
    return name == "PATH_NOT_FOUND" or "PATH_NOT_FOUND" in str(err)


def read_first_available(spark: SparkSession, paths: list[str],
                         reader=read_reviews_csv) -> tuple[DataFrame | None, str | None]:
    """Read the first of ``paths`` that exists; ``(None, None)`` when none does.

    Only a missing path moves on to the next candidate; any other error fails.
    """
    for path in paths:
        try:
            return reader(spark, path), path
        except AnalysisException as err:
            if is_missing_path(err):
                continue
            raise
    return None, None
