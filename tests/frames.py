"""Helpers to compare a Spark result with rows computed another way."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("apps", "store_dump", "dump_records", "analysed_reviews", "banks", "reviews", "lexicon",
          "modifiers", "stop_words", "lemmas", "taxonomy")


def duck_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    table = df.toArrow()
    cols = table.column_names
    return cols, [tuple(_norm(r[c]) for c in cols) for r in table.to_pylist()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    table = con.sql(sql).to_arrow_table()
    cols = table.column_names
    return cols, [tuple(_norm(r[c]) for c in cols) for r in table.to_pylist()]


def _key(row):
    return tuple((x is None, repr(x) if not isinstance(x, (int, float)) else "", x if isinstance(x, (int, float)) else 0)
                 for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None or isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def diff(got: tuple[list[str], list[tuple]], want: tuple[list[str], list[tuple]], limit: int = 5) -> str | None:
    """None when equal as bags (floats to 1e-9), else a short description."""
    gcols, grows = got
    wcols, wrows = want
    if gcols != wcols:
        return f"columns differ: {gcols} vs {wcols}"
    if len(grows) != len(wrows):
        return f"row counts differ: {len(grows)} vs {len(wrows)}"
    gs, ws = sorted(grows, key=_key), sorted(wrows, key=_key)
    bad = [(g, w) for g, w in zip(gs, ws) if not _close(g, w)]
    if bad:
        return f"{len(bad)} rows differ, e.g. " + "; ".join(f"{g} != {w}" for g, w in bad[:limit])
    return None
