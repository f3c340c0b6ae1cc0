"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 6))
    if isinstance(v, decimal.Decimal):
        return ("f", round(float(v), 6))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    return ("o", v)


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def assert_same_rows(df, root: str, sql: str, ordered: bool = False):
    spark_rows = [tuple(_norm(v) if v is not None else None for v in r) for r in df.collect()]
    cols, ddb = duckdb_rows(root, sql)
    ddb_rows = [tuple(_norm(v) if v is not None else None for v in r) for r in ddb]
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    if not ordered:
        spark_rows = sorted(spark_rows, key=_key)
        ddb_rows = sorted(ddb_rows, key=_key)
    assert len(spark_rows) == len(ddb_rows), (len(spark_rows), len(ddb_rows))
    for a, b in zip(spark_rows, ddb_rows):
        assert a == b, (a, b)
