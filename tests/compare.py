"""Comparing Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ("comments", "posts", "book_lines", "messages", "delay_parts", "json_docs", "lexicon", "watchlist")


def normal(value):
    """A hashable, engine-neutral form of one value."""
    if value is None:
        return None
    if hasattr(value, "asDict"):
        return tuple(normal(v) for v in value)
    if isinstance(value, dict):
        return tuple(normal(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normal(v) for v in value)
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, Decimal):
        return float(f"{float(value):.9g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    return value


def rows(records) -> list:
    return sorted((tuple(normal(v) for v in r) for r in records), key=repr)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def diff(left: list, right: list, limit: int = 5) -> str:
    from collections import Counter

    lc, rc = Counter(left), Counter(right)
    only_l = list((lc - rc).elements())[:limit]
    only_r = list((rc - lc).elements())[:limit]
    return f"spark-only {len(list((lc - rc).elements()))}: {only_l}\nsql-only {len(list((rc - lc).elements()))}: {only_r}"
