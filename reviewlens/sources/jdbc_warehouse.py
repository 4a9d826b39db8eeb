"""The bank/review warehouse in a relational database over JDBC.

Same interface as :class:`reviewlens.sources.warehouse.Warehouse`, so the
warehouse jobs (``rebuild``, ``append_reviews``, ``verification_checks``) run
unchanged against either. Writes go through Spark's JDBC writer, one
connection per partition with batched inserts; "drop and recreate" is an
overwrite of an empty frame with the declared column types, so the database
enforces the length limits. Reads of the review table are split into
``num_partitions`` ranges of ``review_id`` so they run in parallel.
Connection settings (URL, user, password, driver) come from the caller.
Column names are created quoted in lower case, as Spark's JDBC writer does.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reviewlens.session import fresh_dir
from reviewlens.sources.warehouse import TABLE_SCHEMAS

# Declared database column types of the string and key columns.
COLUMN_TYPES = {
    "banks": "bank_id BIGINT, bank_name VARCHAR(255), app_name VARCHAR(255)",
    "reviews": "review_id BIGINT, bank_id BIGINT, sentiment_label VARCHAR(50), "
               "identified_theme VARCHAR(100), source VARCHAR(100)",
}
SPLIT_COLUMNS = {"banks": "bank_id", "reviews": "review_id"}

# How databases say that a table is absent; any other error is passed on.
MISSING_TABLE = re.compile(
    r"does not exist|doesn't exist|not found|no such table|invalid object name|ORA-00942", re.IGNORECASE)


class JdbcWarehouse:
    """Bank and review tables in a JDBC database."""

    def __init__(self, spark: SparkSession, url: str, properties: dict[str, str] | None = None,
                 batch_size: int = 10_000, num_partitions: int = 8, prefix: str = ""):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.batch_size = batch_size
        self.num_partitions = num_partitions
        self.prefix = prefix

    def _table(self, name: str) -> str:
        return f"{self.prefix}{name}"

    def schema(self, name: str) -> StructType:
        return TABLE_SCHEMAS[name]

    def exists(self, name: str) -> bool:
        try:
            self.spark.read.jdbc(self.url, f"(SELECT * FROM {self._table(name)} WHERE 1 = 0) t",
                                 properties=self.properties).schema
            return True
        except Exception as error:
            if MISSING_TABLE.search(str(error)):
                return False
            raise

    def read(self, name: str) -> DataFrame:
        table = self._table(name)
        key = SPLIT_COLUMNS[name]
        bounds = self.spark.read.jdbc(
            self.url, f'(SELECT MIN("{key}") AS lo, MAX("{key}") AS hi FROM {table}) b',
            properties=self.properties).first()
        if bounds is None or bounds[0] is None or self.num_partitions <= 1:
            df = self.spark.read.jdbc(self.url, table, properties=self.properties)
        else:
            df = self.spark.read.jdbc(self.url, table, column=key, lowerBound=int(bounds[0]),
                                      upperBound=int(bounds[1]) + 1, numPartitions=self.num_partitions,
                                      properties=self.properties)
        cols = {c.lower(): c for c in df.columns}
        return df.select(*[df[cols[f.name.lower()]].cast(f.dataType).alias(f.name) for f in self.schema(name)])

    def recreate(self, name: str) -> None:
        """Drop and recreate ``name`` as an empty table with the declared types."""
        empty = self.spark.createDataFrame([], self.schema(name))
        props = {**self.properties, "createTableColumnTypes": COLUMN_TYPES[name]}
        empty.write.jdbc(self.url, self._table(name), mode="overwrite", properties=props)

    def create_if_absent(self, name: str) -> None:
        if not self.exists(name):
            self.recreate(name)

    def append(self, name: str, df: DataFrame) -> None:
        """Insert rows; an absent table is created, a stored one is never replaced."""
        cols = [f.name for f in self.schema(name).fields]
        props = {**self.properties, "batchsize": str(self.batch_size), "createTableColumnTypes": COLUMN_TYPES[name]}
        df.select(*cols).write.jdbc(self.url, self._table(name), mode="append", properties=props)

    def save(self, replaced: Mapping[str, DataFrame] | None = None,
             appended: Mapping[str, DataFrame] | None = None) -> None:
        """Replace tables by these rows, or add rows to them.

        All rows are stored in the work folder before the first table changes,
        so an error in working them out leaves the database as it was. Each
        table is then written on its own; a database error in between can leave
        some of them changed.
        """
        ready = []
        for tables in (replaced, appended):
            for name, rows in (tables or {}).items():
                path = fresh_dir(self.spark, f"{name}-to-load")
                rows.write.parquet(path)
                ready.append((name, path, tables is replaced))
        for name, path, anew in ready:
            if anew:
                self.recreate(name)
            self.append(name, self.spark.read.parquet(path))

    def register_views(self) -> None:
        for name in TABLE_SCHEMAS:
            if self.exists(name):
                self.read(name).createOrReplaceTempView(name)
