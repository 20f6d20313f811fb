"""Helpers for comparing Spark results with reference results as multisets of rows."""

from __future__ import annotations

import collections
import decimal
import math

import duckdb

TABLES = ("summons_fy2021", "summons_fy2022", "summons_fy2023", "prior_dictionary", "libsvm_lines")


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df) -> collections.Counter:
    return collections.Counter(tuple(norm(x) for x in r) for r in df.collect())


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], collections.Counter]:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), collections.Counter(tuple(norm(x) for x in r) for r in rel.fetchall())
