"""Multiset comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("report_files", "sheet_rows", "workbook_blobs", "beneficiaries", "header_aliases",
          "administrations", "monthly_rates", "allocation_history")


def duck(folder, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6 - int(math.floor(math.log10(abs(v)))) if v else 0)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def canon(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=repr)


def assert_same(spark_cols, spark_rows, duck_cols, duck_rows):
    assert list(spark_cols) == list(duck_cols), (spark_cols, duck_cols)
    a, b = canon(spark_rows), canon(duck_rows)
    assert len(a) == len(b), f"{len(a)} spark rows vs {len(b)} reference rows"
    for x, y in zip(a, b):
        assert x == y, f"first difference: {x} != {y}"
