"""Row-set comparison of Spark results with DuckDB results over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

INPUT_TABLES = [
    "climate_cube",
    "r0_cube",
    "population_cube",
    "region_cube",
    "region_shapes",
    "source_manifest",
    "lake_files",
    "value_requests",
]


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB with every input table of ``folder`` as a view."""
    con = duckdb.connect()
    for t in INPUT_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    """A hashable, tolerance-free canonical form of one value."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return float(f"{v:.10g}")
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return list(rel.columns), [tuple(norm(x) for x in r) for r in rel.fetchall()]


def _coarse(v):
    if isinstance(v, float):
        return float(f"{v:.6g}")
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _close_rows(got: list[tuple], expected: list[tuple]) -> bool:
    """Same rows up to a relative float tolerance (sums in another order)."""
    if len(got) != len(expected):
        return False
    def key(r):
        return repr(_coarse(r))

    return all(_close(a, b) for a, b in zip(sorted(got, key=key), sorted(expected, key=key)))


def diff(spark_df, con, sql: str, ordered: bool = False, limit: int = 5) -> str | None:
    """None when both give the same rows (and order, if asked), else a short report."""
    cols, expected = duck_rows(con, sql)
    got = spark_rows(spark_df)
    if [c.lower() for c in spark_df.columns] != [c.lower() for c in cols]:
        return f"columns differ: spark {spark_df.columns} vs sql {cols}"
    if ordered:
        if got != expected:
            first = next((i for i, (a, b) in enumerate(zip(got, expected)) if a != b), min(len(got), len(expected)))
            return f"order/rows differ at {first}: {len(got)} vs {len(expected)} rows"
        return None
    cg, ce = Counter(got), Counter(expected)
    if cg == ce or _close_rows(got, expected):
        return None
    extra = list((cg - ce).elements())[:limit]
    missing = list((ce - cg).elements())[:limit]
    return (
        f"{len(got)} rows vs {len(expected)} expected; "
        f"unexpected {sum((cg - ce).values())} e.g. {extra}; missing {sum((ce - cg).values())} e.g. {missing}"
    )
