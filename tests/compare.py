"""Order-insensitive comparison of Spark results with DuckDB statements."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ["stations", "register", "ticks", "servers", "perf", "anomalies", "plants", "robots",
          "failures", "airports", "routes", "reviews", "conversations", "weblog", "social_vertices",
          "social_edges", "patches"]


def duckdb_over_tables(root: str, sql: str):
    """Run ``sql`` in DuckDB with each table of ``root`` as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item(), digits)
        except (AttributeError, ValueError):
            pass
    try:
        from decimal import Decimal
        if isinstance(v, Decimal):
            return int(v) if v == v.to_integral_value() else round(float(v), digits)
    except ImportError:
        pass
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same_rows(spark_df, expected_rows, digits: int = 9, ordered: bool = False):
    """Spark result equals the expected rows as a multiset (or sequence)."""
    got = [tuple(_norm(v, digits) for v in r) for r in spark_rows(spark_df)]
    exp = [tuple(_norm(v, digits) for v in r) for r in expected_rows]
    if ordered:
        assert got == exp
        return
    cg, ce = Counter(got), Counter(exp)
    if cg != ce:
        missing = list((ce - cg).elements())[:5]
        extra = list((cg - ce).elements())[:5]
        raise AssertionError(f"{len(got)} rows vs {len(exp)} expected; "
                             f"missing {missing}; unexpected {extra}")


def assert_matches_sql(spark_df, root: str, sql: str, digits: int = 9):
    cols, rows = duckdb_over_tables(root, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], \
        f"columns {spark_df.columns} vs {cols}"
    assert_same_rows(spark_df, rows, digits)
    return len(rows)
