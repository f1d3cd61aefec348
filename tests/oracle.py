"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "receipt_feed guests pos_customers bot_events preorder_payloads weather_polls "
    "store_terminals category_rules loyalty_perks modifier_options menu_catalog menu_changes"
).split()


def duck_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """In-process DuckDB with every input table registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, places: int):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (float, decimal.Decimal)):
        f = float(value)
        if math.isnan(f):
            return "nan"
        return round(f, places)
    if isinstance(value, int):
        return float(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(sorted((str(k), _norm(v, places)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, places) for v in value)
    if hasattr(value, "asDict"):
        return tuple(_norm(v, places) for v in value)
    return value


def spark_rows(df, places: int = 4) -> list[tuple]:
    return sorted((tuple(_norm(v, places) for v in row) for row in df.collect()), key=repr)


def duck_rows(con, sql: str, places: int = 4) -> list[tuple]:
    rows = con.execute(sql).fetchall()
    return sorted((tuple(_norm(v, places) for v in row) for row in rows), key=repr)


def diff(left: list[tuple], right: list[tuple], limit: int = 5) -> str:
    """Human-readable multiset difference of two normalised row lists."""
    from collections import Counter

    lc, rc = Counter(left), Counter(right)
    only_left = list((lc - rc).elements())[:limit]
    only_right = list((rc - lc).elements())[:limit]
    return (
        f"spark rows={len(left)} duckdb rows={len(right)}\n"
        f"only in spark: {only_left}\nonly in duckdb: {only_right}"
    )
