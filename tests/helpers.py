"""Shared test helpers: canonical row forms and DuckDB views of the tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from pathlib import Path

TABLES = ("report_texts", "report_pages", "report_changes", "ontology_terms",
          "ontology_files", "stop_words", "issuers")


def data_dir(sf: str) -> str:
    """Folder of one scale factor under ``TEST_DATA_DIR`` (no default)."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / sf)


def canon(value, digits: int = 6):
    """A hashable, order-free form of a value, floats rounded."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits) + 0.0
    if isinstance(value, dict):
        return tuple(sorted((canon(k), canon(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return tuple(canon(v) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if hasattr(value, "tolist"):
        return canon(value.tolist())
    return value


def canon_rows(rows, digits: int = 6) -> list:
    return sorted((canon(tuple(r), digits) for r in rows), key=repr)


def duckdb_connection(tables_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(tables_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def diff(spark_rows, sql_rows, limit: int = 5) -> str:
    a, b = canon_rows(spark_rows), canon_rows(sql_rows)
    only_a = [r for r in a if r not in set(b)][:limit]
    only_b = [r for r in b if r not in set(a)][:limit]
    return f"spark={len(a)} sql={len(b)}\nonly spark: {only_a}\nonly sql: {only_b}"
