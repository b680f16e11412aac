"""Comparison of Spark results with DuckDB statements and with hand-built expectations."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

from skylane.sources.tables import TABLES


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, bool):
            out.append((1, str(v)))
        elif isinstance(v, (int, float)):
            out.append((2, float(f"{float(v):.6g}")))
        else:
            out.append((3, str(v)))
    return out


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def assert_rows_match(actual_names, actual_rows, expected_names, expected_rows, tol=1e-6):
    assert [n.lower() for n in actual_names] == [n.lower() for n in expected_names], (actual_names, expected_names)
    a = sorted((tuple(_norm(v) for v in r) for r in actual_rows), key=_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected_rows), key=_key)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert all(_close(x, y, tol) for x, y in zip(ra, re_)), f"row {i} differs:\n {ra}\n {re_}"


def assert_matches_sql(df, sql: str, data_dir: str, tol=1e-6):
    names, rows = duck_rows(sql, data_dir)
    assert_rows_match(df.columns, [tuple(r) for r in df.collect()], names, rows, tol)


def table(spark, tmp_path, name, source, rows):
    """A table of the columns of ``source``, null but for those given in ``rows``, written under ``tmp_path``."""
    schema = spark.read.parquet(source).schema
    given = spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)
    given.write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)
