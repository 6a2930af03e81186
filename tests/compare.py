"""Multiset comparison of a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime
import math
from collections import Counter


def _norm(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalized(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def duck_rows(sql: str, tables_dir: str, tables: list[str]):
    import duckdb

    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _close(x, y, rel: float) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return x == y or math.isclose(x, y, rel_tol=rel, abs_tol=1e-12)
    return _norm(x) == _norm(y)


def _rows_close(got, expected, digits: int) -> bool:
    """Pairwise comparison after sorting both sides by a coarse key."""
    if len(got) != len(expected):
        return False
    def key(r):
        return repr(tuple(_norm(v, 5) for v in r))

    rel = 10.0 ** (1 - digits)
    return all(
        all(_close(x, y, rel) for x, y in zip(a, b))
        for a, b in zip(sorted(got, key=key), sorted(expected, key=key))
    )


def assert_same(spark_df, sql: str, tables_dir: str, tables: list[str], digits: int = 9) -> int:
    """Assert the Spark rows equal the SQL rows as multisets; returns the row count.

    Floats are compared to ``digits`` significant digits.
    """
    cols, expected = duck_rows(sql, tables_dir, tables)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = [tuple(r) for r in spark_df.collect()]
    a, b = normalized(got, digits), normalized(expected, digits)
    if a != b and not _rows_close(got, expected, digits):
        only_spark = list((a - b).items())[:5]
        only_sql = list((b - a).items())[:5]
        raise AssertionError(f"{len(got)} vs {len(expected)} rows; spark only {only_spark}; sql only {only_sql}")
    return len(got)
