"""Comparing a Spark result with a DuckDB reference query over the same Parquet sheets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

SHEETS = ("raw_customers", "raw_products", "raw_orders", "raw_order_items", "raw_marketing", "raw_feedback")
LOGS = tuple(sheet.replace("raw_", "loads_") for sheet in SHEETS)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in SHEETS + LOGS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return bool(v)
    if isinstance(v, int):
        return round(float(v), 6)
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def diff(spark_df, source_dir: str, sql: str, limit: int = 5) -> str:
    """Empty string when equal as multisets (columns matched by name), else a short report."""
    names, expected = duckdb_rows(source_dir, sql)
    got_names = spark_df.columns
    if [n.lower() for n in names] != [n.lower() for n in got_names]:
        return f"columns differ: spark={got_names} reference={names}"
    got = normalized([tuple(r) for r in spark_df.collect()])
    exp = normalized(expected)
    if got == exp:
        return ""
    extra = list((got - exp).elements())[:limit]
    missing = list((exp - got).elements())[:limit]
    return (f"rows spark={sum(got.values())} reference={sum(exp.values())}\n"
            f"only in spark: {extra}\nonly in reference: {missing}")
