"""Compare a Spark query with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "bancos", "cooperativas_credito", "sociedades", "administradoras_consorcio", "agencias",
    "info_cadastral_entidades", "demonstracao_resultado", "report_files", "feed_payloads",
    "toll_archives", "dw_load_control",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).quantize(decimal.Decimal("0.01"))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(records) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in records)


def compare(spark_df, con, sql: str) -> tuple[Counter, Counter]:
    """(rows only Spark returned, rows only DuckDB returned)."""
    cols = spark_df.columns
    got = rows_of(tuple(r) for r in spark_df.collect())
    rel = con.sql(sql)
    want_rows = rel.fetchall()
    names = [d[0] for d in rel.description]
    order = [names.index(c) for c in cols]
    want = rows_of(tuple(r[i] for i in order) for r in want_rows)
    return got - want, want - got
