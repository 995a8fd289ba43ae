"""Reports on a small stored lake with made-up people and regions."""

from __future__ import annotations

import datetime as dt

from gridlake import schemas
from gridlake.plans import reports
from gridlake.plans.lake import Lake


def square(x: float) -> list:
    corners = [(x, 0.0), (x + 1, 0.0), (x + 1, 1.0), (x, 1.0), (x, 0.0)]
    return [[[{"x": a, "y": b} for a, b in corners]]]


def test_people_at_risk_come_from_stored_tables_only(spark, scratch_dir):
    lake = Lake(spark, f"{scratch_dir}/lake")
    shapes = [(code, 0, code[:2], None, None, None, None, None, square(x)) for code, x in (("QA", 0.0), ("QB", 1.0))]
    lake.load_regions(spark.createDataFrame(shapes, schemas.INPUTS["region_shapes"]))
    cells = [0.5, 1.0, 1.5]  # the second lies on the shared border
    lake.append("grid_points", spark.createDataFrame([(i, 0.5, x, None) for i, x in enumerate(cells, 1)], schemas.GRID_POINTS))
    day = dt.date(2018, 3, 1)
    facts = [("R0", 201803, day, 0.5, x, r0) for x, r0 in zip(cells, (0.2, 1.0, 3.0))]
    facts += [("total-population", 201803, day, 0.5, x, n) for x, n in zip(cells, (30.0, 10.0, 0.0))]
    lake.append("grid_values", spark.createDataFrame(facts, schemas.GRID_VALUES))
    lake.index_regions()
    found = reports.population_at_risk(lake)
    assert all(f"{scratch_dir}/lake/" in file for file in found.inputFiles())
    assert sorted(map(tuple, found.collect())) == [("QA", 201803, 2, 40.0, 10.0, 0.25), ("QB", 201803, 2, 10.0, 10.0, 1.0)]


def test_clean_regional_batches_are_stored_once(spark, scratch_dir):
    lake = Lake(spark, f"{scratch_dir}/lake", new=True)
    shape = [("QA", 0, "QA", None, None, None, None, None, square(0.0))]
    lake.load_regions(spark.createDataFrame(shape, schemas.INPUTS["region_shapes"]))
    day = dt.date(2018, 3, 1)
    lake.append("time_points", spark.createDataFrame([(1, day, 2018, 3, 1)], schemas.TIME_POINTS))
    lake.append("var_types", spark.createDataFrame([(1, "R0", "1", None)], schemas.VAR_TYPES))
    batch = spark.createDataFrame([("R0", 201803, day, "QA", 0.0)], schemas.REGION_VALUES)
    assert lake.append_region_checked(batch).count() == 0 and lake.read("region_values").count() == 1
    assert [r.kind for r in lake.append_region_checked(batch).collect()] == ["stored_duplicate"]
    assert lake.read("region_values").count() == 1
