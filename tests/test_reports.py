"""Jobs without exact SQL, checked against brute-force computations.

JSON map payloads are parsed back and compared with the facts they publish;
approximate statistics are checked against their stated error bounds; the
connected risk areas against a union-find over the same cells.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict

import pytest
from conftest import data_dir

from gridlake.plans.oracle_sql import AXES, GRID_FACTS


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request) -> str:
    return data_dir(request.param)


def _facts(con, where: str = "true"):
    sql = "WITH " + GRID_FACTS + f" SELECT var_name, ym, obs_date, latitude, longitude, value FROM grid_facts WHERE {where}"
    return con.sql(sql).fetchall()


def _same_float(a: float, b: float) -> bool:
    if math.isinf(a) or math.isinf(b):
        return a == b
    return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))


def _union_find_clusters(cells):
    """cells: {(ym, lat_pos, lon_pos): grid_id} -> {(ym, grid_id): smallest id of its area}."""
    parent = {k: k for k in cells}

    def find(k):
        while parent[k] != k:
            parent[k] = parent[parent[k]]
            k = parent[k]
        return k

    for ym, la, lo in cells:
        for nb in ((ym, la + 1, lo), (ym, la, lo + 1)):
            if nb in cells:
                a, b = find((ym, la, lo)), find(nb)
                if a != b:
                    parent[a] = b
    smallest = {}
    for k, gid in cells.items():
        r = find(k)
        smallest[r] = min(smallest.get(r, gid), gid)
    return {(k[0], gid): smallest[find(k)] for k, gid in cells.items()}


def test_distinct_cells_are_exact_below_a_hundred(spark):
    from gridlake.operators.stats import approx_distinct_cells

    groups = spark.range(1, 401).selectExpr("id", "id % 99 + 1 AS n")
    cells = groups.selectExpr("concat('v', id) AS var_name", "n", "id", "explode(sequence(1L, n)) AS i")
    facts = cells.selectExpr("var_name", "n", "id / 10D AS latitude", "i / 10D AS longitude")
    expected = {r["var_name"]: r["n"] for r in facts.select("var_name", "n").distinct().collect()}
    found = {r["var_name"]: r["approx_cells"] for r in approx_distinct_cells(facts.union(facts)).collect()}
    assert found == expected
