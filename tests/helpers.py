"""Helpers to compare Spark results with DuckDB statements and with each other."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ["form_answers", "form_submissions", "submission_log", "flowchart_results", "role_rules", "type_rules"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Row):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", int(round(v.timestamp() * 1_000_000)))
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def spark_rows(df: DataFrame) -> list:
    """Collect with timestamps as UTC microseconds, independent of time zones."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_micros(F.col(f"`{f.name}`")).alias(f.name))
        else:
            cols.append(F.col(f"`{f.name}`"))
    rows = df.select(*cols).collect()
    ts_cols = {i for i, f in enumerate(df.schema.fields) if isinstance(f.dataType, T.TimestampType)}
    out = []
    for r in rows:
        out.append(tuple(("ts", v) if (i in ts_cols and v is not None) else _norm(v) for i, v in enumerate(r)))
    return sorted(out, key=repr)


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same(spark_result: list, duck_result: list, name: str = "") -> None:
    if spark_result != duck_result:
        s, d = set(map(repr, spark_result)), set(map(repr, duck_result))
        only_s = sorted(s - d)[:5]
        only_d = sorted(d - s)[:5]
        raise AssertionError(
            f"{name}: {len(spark_result)} Spark rows vs {len(duck_result)} DuckDB rows\n"
            f"only in Spark: {only_s}\nonly in DuckDB: {only_d}"
        )
