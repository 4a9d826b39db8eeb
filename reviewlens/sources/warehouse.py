"""A small bank/review warehouse stored as Parquet tables.

Both tables change together or not at all (see ``sources.datasets``): a load
that fails leaves the stored rows readable.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from reviewlens.schemas import BANKS_SCHEMA, REVIEWS_SCHEMA
from reviewlens.sources.datasets import Datasets

TABLE_SCHEMAS = {"banks": BANKS_SCHEMA, "reviews": REVIEWS_SCHEMA}


class Warehouse(Datasets):
    """The tables ``banks`` and ``reviews`` with their declared columns, under one root folder."""

    def save(self, replaced: Mapping[str, DataFrame] | None = None,
             appended: Mapping[str, DataFrame] | None = None) -> None:
        """Replace tables by these rows, or add rows to them, in one step."""
        def stored(tables: Mapping[str, DataFrame] | None) -> dict[str, str]:
            return {name: self.write(name, rows.select(*TABLE_SCHEMAS[name].fieldNames()))
                    for name, rows in (tables or {}).items()}

        self.publish(stored(replaced), stored(appended))

    def register_views(self) -> None:
        """Expose the current tables as temporary views ``banks`` and ``reviews``."""
        for name in TABLE_SCHEMAS:
            if self.exists(name):
                self.read(name).createOrReplaceTempView(name)
