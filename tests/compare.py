"""Row comparison between Spark results and DuckDB statements of the expected rows."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def normalise(value, digits: int = 6):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return float(f"{value:.{digits}g}")
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(normalise(v, digits) for v in value.values())
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if hasattr(value, "asDict"):
        return tuple(normalise(v, digits) for v in value)
    if isinstance(value, int) and not isinstance(value, bool):
        return value
    return value


def row_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def canonical(rows, digits: int = 6):
    out = [tuple(normalise(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def assert_same_rows(spark_df, folder: str, sql: str, digits: int = 6):
    cols, expected = duckdb_rows(folder, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    actual = [tuple(r) for r in spark_df.collect()]
    a, e = canonical(actual, digits), canonical(expected, digits)
    assert len(a) == len(e), (len(a), len(e))
    if a != e:
        diffs = [(x, y) for x, y in zip(a, e) if x != y][:5]
        raise AssertionError(f"{len(diffs)} differing rows, first: {diffs}")
