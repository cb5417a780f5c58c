"""Helpers to compare a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
from pyspark.sql import DataFrame

TABLES = ("click_messages", "click_messages_later", "outage_messages", "outage_archive")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) if math.isfinite(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def spark_rows(df: DataFrame, columns: list[str]) -> list[tuple]:
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df.collect()), key=_key)


def sql_rows(con: duckdb.DuckDBPyConnection, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()), key=_key)


def assert_same_rows(df: DataFrame, con, sql: str, columns: list[str] | None = None) -> int:
    columns = columns or df.columns
    got = spark_rows(df, columns)
    want = sql_rows(con, sql, columns)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference: spark {g} vs sql {w}"
    return len(got)


def message_frame(spark, payloads, topic="weblog", start_id=1, keys=None):
    """A message table of the given payloads, one partition, offsets in order."""
    from gridpulse.sources.tables import MESSAGE_SCHEMA

    base = dt.datetime(2022, 3, 10, 0, 0, 0)
    rows = []
    for i, p in enumerate(payloads):
        key = keys[i] if keys else None
        rows.append((start_id + i, topic, 0, start_id + i, base + dt.timedelta(seconds=i), key, p))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def archive_frame(spark, lines, source_file="export_0.tsv"):
    from gridpulse.sources.tables import ARCHIVE_SCHEMA

    return spark.createDataFrame([(line, source_file) for line in lines], ARCHIVE_SCHEMA)
