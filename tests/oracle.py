"""Compare a Spark job with its DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb
from pyspark.sql import Row


def duckdb_rows(sf_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(sf_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, Row):
        return tuple(sorted((k, norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        if set(v.keys()) == {"key", "value"} and isinstance(v["key"], list):
            return tuple(sorted((norm(k), norm(x)) for k, x in zip(v["key"], v["value"])))
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, Decimal):
        return float(v) if v != v.to_integral_value() else int(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == int(v) and abs(v) < 1e15:
            return int(v)
        return float(f"{v:.9g}")
    if isinstance(v, bool):
        return v
    return v


def _close(a, b) -> bool:
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    return tuple((x is None, repr(x)) for x in row)


def assert_same(spark_df, sf_dir: str, sql: str, key: list[str] | None = None, limit_report: int = 5):
    scols = spark_df.columns
    srows = [tuple(norm(r[c]) for c in scols) for r in spark_df.collect()]
    dcols, drows_raw = duckdb_rows(sf_dir, sql)
    assert [c.lower() for c in dcols] == [c.lower() for c in scols], (dcols, scols)
    drows = [tuple(norm(x) for x in r) for r in drows_raw]
    if key:
        idx = [scols.index(k) for k in key]

        def by_key(r):
            return tuple((r[i] is None, repr(r[i])) for i in idx)

        srows.sort(key=by_key)
        drows.sort(key=by_key)
    else:
        srows.sort(key=_sort_key)
        drows.sort(key=_sort_key)
    assert len(srows) == len(drows), f"row counts differ: spark {len(srows)} duckdb {len(drows)}"
    bad = [(s, d) for s, d in zip(srows, drows) if not _close(s, d)]
    assert not bad, "first differences:\n" + "\n".join(f"spark {s}\nduck  {d}" for s, d in bad[:limit_report])
    return len(srows)
