"""Reference SQL (DuckDB dialect) stating what each deterministic query returns.

One ``<query>.sql`` file per query, written over the input tables as views
named after them. The test suite runs each file in DuckDB and compares the
rows with the Spark job's output.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """``{query name: SQL text}`` for every ``.sql`` file in this package."""
    out = {}
    for entry in sorted(resources.files(__name__).iterdir(), key=lambda e: e.name):
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out
