"""Estimated R0: which cells get one, and how far off the held-back cells are."""

from __future__ import annotations

import math

import pytest
from compare import duck_connection
from pyspark.sql import functions as F

from gridlake.operators import gaps
from gridlake.plans import jobs
from gridlake.plans.oracle_sql import GRID_FACTS

CELLS = "ym int, grid_id long, place long, t2m double, tp double, r0 double"


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_held_back_cells_are_estimated_well(spark, request, folder):
    folder = request.getfixturevalue(folder)
    rows = jobs.fill_r0_gaps_job(spark, folder).collect()
    con = duck_connection(folder)
    facts = con.execute("WITH " + GRID_FACTS + """
      SELECT f.ym, g.id, max(CASE WHEN var_name = 'R0' THEN value END),
             max(CASE WHEN var_name = 't2m' THEN 1 END)
      FROM grid_facts f JOIN grid_points g USING (latitude, longitude) WHERE day(obs_date) = 1 GROUP BY ALL""").fetchall()
    known = {(ym, i): r0 for ym, i, r0, warm in facts if warm}
    expected = {k: r0 for k, r0 in known.items() if r0 is None or k[1] % 11 == 0}
    assert {(r.ym, r.grid_id): r.actual for r in rows} == expected and len(rows) == len(expected)
    assert all((r.kind == "gap") == (r.actual is None) and 0 <= r.estimate < math.inf for r in rows)
    learned = {}
    for ym, i, r0, _ in facts:
        if r0 is not None and r0 < math.inf and i % 11:
            learned.setdefault(ym, []).append(r0)
    check = [(r, sum(learned[r.ym]) / len(learned[r.ym])) for r in rows if r.kind == "check" and r.actual < math.inf]
    error = sum(abs(r.actual - r.estimate) for r, _ in check)
    assert check and error <= 0.5 * sum(abs(r.actual - guess) for r, guess in check)


def test_held_back_values_are_never_learned(spark):
    rows = [(201801 + i % 12, i, i % 4, 10.0 + i % 7, [None, math.inf, 3.0 * i][i % 3], 0.1 * (i % 7)) for i in range(200)]
    cells = spark.createDataFrame(rows, CELLS)
    changed = cells.withColumn("r0", F.when(F.col("grid_id") % 11 == 0, 99.0).otherwise(F.col("r0")))
    found = [
        {r.grid_id: pytest.approx(r.estimate) for r in gaps.estimate_r0(c).collect()} for c in (cells, changed)
    ]
    assert found[0] == {i: e.expected for i, e in found[1].items()}


def test_nothing_to_learn_from(spark):
    cells = spark.createDataFrame([(201801, 1, 0, 400.0, None, None)], CELLS)
    assert [tuple(r) for r in gaps.estimate_r0(cells).collect()] == [(201801, 1, "gap", None, 0.0)]
    assert gaps.estimate_r0(cells.where("false")).count() == 0
