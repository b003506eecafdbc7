"""Compare a Spark result with the result of SQL that DuckDB runs over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("num", round(float(v), 6))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", round(v, 6))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("map", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if hasattr(v, "asDict"):
        return ("row", tuple(_norm(x) for x in v))
    return ("v", v)


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duckdb_rows(tables_dir: str, sql: str, columns: list[str]):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(tables_dir)):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{tables_dir}/{f}')")
    rel = con.execute(sql)
    got_cols = [d[0] for d in rel.description]
    data = rel.fetchall()
    idx = [got_cols.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in data]


def assert_same_rows(spark_df, tables_dir: str, sql: str, expected_columns: list[str] | None = None):
    """The Spark result equals the SQL result as a multiset, column by column."""
    cols = spark_df.columns
    if expected_columns is not None:
        assert cols == expected_columns, f"columns {cols} != {expected_columns}"
    got = Counter(rows_of_spark(spark_df))
    want = Counter(duckdb_rows(tables_dir, sql, cols))
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}")
    return sum(got.values())
