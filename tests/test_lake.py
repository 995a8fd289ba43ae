"""Integrity of the lake's loads: validation before writes, cascades, merges."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from gridlake import schemas
from gridlake.plans.lake import Lake, LoadRejected

D1 = dt.date(2017, 1, 1)


def _lake(spark, scratch_dir):
    lake = Lake(spark, os.path.join(scratch_dir, "lake"))
    lake.init_tables()
    lake.append("grid_points", spark.createDataFrame(
        [(1, 40.0, 0.0, "p"), (2, 40.0, 5.0, "p")], schemas.GRID_POINTS))
    lake.append("time_points", spark.createDataFrame([(1, D1, 2017, 1, 1)], schemas.TIME_POINTS))
    lake.append("var_types", spark.createDataFrame([(1, "t2m", "K", None), (2, "tp", "m", None)], schemas.VAR_TYPES))
    return lake


def _facts(spark, rows):
    return spark.createDataFrame(rows, schemas.GRID_VALUES)


def test_append_checked_writes_nothing_when_a_violation_exists(spark, scratch_dir):
    lake = _lake(spark, scratch_dir)
    batch = _facts(spark, [
        ("t2m", 201701, D1, 40.0, 0.0, 1.0),
        ("t2m", 201701, D1, 40.0, 0.0, 1.0),  # repeated key
        ("t2m", 201701, D1, 41.0, 0.0, 2.0),  # no such grid point
        ("t2m", 201702, dt.date(2017, 2, 1), 40.0, 5.0, 3.0),  # no such day
    ])
    v = {(r["kind"], r["n"]) for r in lake.append_checked(batch).collect()}
    assert v == {("duplicate", 2), ("orphan_point", 1), ("orphan_time", 1)}
    assert lake.read("grid_values").count() == 0


def test_append_checked_appends_a_clean_batch_and_ignores_an_empty_one(spark, scratch_dir):
    lake = _lake(spark, scratch_dir)
    assert lake.append_checked(_facts(spark, [])).count() == 0
    assert lake.read("grid_values").count() == 0
    good = _facts(spark, [("t2m", 201701, D1, 40.0, 0.0, 1.0), ("tp", 201701, D1, 40.0, 5.0, 0.0)])
    assert lake.append_checked(good).count() == 0
    assert sorted(tuple(r) for r in lake.read("grid_values").collect()) == sorted(tuple(r) for r in good.collect())
    assert lake.read("grid_values").columns == [f.name for f in schemas.GRID_VALUES]


def test_append_checked_needs_registered_names_and_values(spark, scratch_dir):
    lake = _lake(spark, scratch_dir)
    good = ("tp", 201701, D1, 40.0, 5.0, 0.0)
    batch = _facts(spark, [
        good,
        ("t2m", 201701, D1, 40.0, 0.0, None),
        ("t2m", 201701, D1, 40.0, 5.0, float("nan")),
        ("dew", 201701, D1, 40.0, 0.0, 1.0),
        ("dew", 201701, D1, 40.0, 5.0, 1.0),
        (None, 201701, D1, 40.0, 5.0, 1.0),
    ])
    v = sorted((r.kind, r.var_name or "", r.longitude, r.n) for r in lake.append_checked(batch).collect())
    assert v == [
        ("missing_value", "t2m", 0.0, 1), ("missing_value", "t2m", 5.0, 1),
        ("orphan_variable", "", None, 1), ("orphan_variable", "dew", None, 2),
    ]
    assert lake.read("grid_values").count() == 0
    assert lake.append_checked(_facts(spark, [("tp", 190001, *good[2:])])).count() == 0  # the month of another day
    assert [tuple(r) for r in lake.read("grid_values").collect()] == [good]


def _shapes(spark, codes):
    square = [[[{"x": 0.0, "y": 0.0}, {"x": 1.0, "y": 0.0}, {"x": 1.0, "y": 1.0}, {"x": 0.0, "y": 0.0}]]]
    return spark.createDataFrame(
        [(c, len(c) - 2 if c else 0, "QA", "n", "n", 1.0, 1.0, 1.0, square) for c in codes], schemas.INPUTS["region_shapes"])


def test_region_reload_validates_first_and_cascades(spark, scratch_dir):
    lake = _lake(spark, scratch_dir)
    lake.load_regions(_shapes(spark, ["QA", "QA1"]))
    lake.append("region_values", spark.createDataFrame([("R0", 201701, D1, "QA", 1.0)], schemas.REGION_VALUES))
    lake.append("grid_values", _facts(spark, [("t2m", 201701, D1, 40.0, 0.0, 1.0)]))
    with pytest.raises(LoadRejected):
        lake.load_regions(_shapes(spark, ["QB", "QB"]))
    # a rejected reload leaves everything as it was
    assert lake.read("regions").count() == 2 and lake.read("region_values").count() == 1
    regions = lake.load_regions(_shapes(spark, ["QB"]))
    assert [r["nuts_id"] for r in lake.read("regions").collect()] == ["QB"]
    assert (regions.first()["xmin"], regions.first()["ymax"]) == (0.0, 1.0)
    assert lake.read("region_values").count() == 0
    assert lake.read("grid_values").count() == 1


def test_replacing_a_table_ignores_the_session_overwrite_mode(spark, scratch_dir):
    lake = _lake(spark, scratch_dir)
    lake.append("region_values", spark.createDataFrame([("R0", 201701, D1, "QA", 1.0)], schemas.REGION_VALUES))
    lake.append("grid_values", _facts(spark, [("t2m", 201701, D1, 40.0, 0.0, 1.0)]))
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        lake.load_regions(_shapes(spark, ["QB"]))
        assert lake.read("region_values").count() == 0
        lake.init_tables(replace=True)
        assert lake.read("grid_values").count() == 0
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def test_cascade_delete_removes_only_that_variable(spark, scratch_dir):
    lake = _lake(spark, scratch_dir)
    lake.append("grid_values", _facts(spark, [("t2m", 201701, D1, 40.0, 0.0, 1.0), ("tp", 201701, D1, 40.0, 0.0, 2.0)]))
    lake.cascade_delete(["tp"])
    assert [r["name"] for r in lake.read("var_types").collect()] == ["t2m"]
    assert [r["var_name"] for r in lake.read("grid_values").collect()] == ["t2m"]
    assert not os.path.exists(os.path.join(lake.path("grid_values"), "var_name=tp"))


def test_merge_reports_changed_values_and_upserts(spark, scratch_dir):
    lake = _lake(spark, scratch_dir)
    lake.append("grid_values", _facts(spark, [("t2m", 201701, D1, 40.0, 0.0, 1.0), ("t2m", 201701, D1, 40.0, 5.0, 2.0)]))
    changes = lake.merge_grid_facts(_facts(spark, [("t2m", 201701, D1, 40.0, 0.0, 1.5), ("t2m", 201701, D1, 40.0, 5.0, 2.0),
                                                    ("tp", 201701, D1, 40.0, 5.0, 0.0)]))
    assert [(r["longitude"], r["old_value"], r["new_value"]) for r in changes.collect()] == [(0.0, 1.0, 1.5)]
    got = sorted((r["var_name"], r["longitude"], r["value"]) for r in lake.read("grid_values").collect())
    assert got == [("t2m", 0.0, 1.5), ("t2m", 5.0, 2.0), ("tp", 5.0, 0.0)]


def test_partitioned_table_layout(spark, scratch_dir):
    lake = _lake(spark, scratch_dir)
    rows = [("t2m", 201701, D1, float(lat), 0.0, 1.0) for lat in range(50)]
    lake.append("grid_values", _facts(spark, rows).repartition(8))
    part = os.path.join(lake.path("grid_values"), "var_name=t2m", "ym=201701")
    files = [f for f in os.listdir(part) if f.endswith(".parquet")]
    assert len(files) == 1  # rebalanced: not one small file per task
    lats = [r["latitude"] for r in spark.read.parquet(os.path.join(part, files[0])).collect()]
    assert lats == sorted(lats)
    plan = lake.read("grid_values").where((F.col("var_name") == "t2m") & (F.col("ym") == 201701))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "ym" in plan


def test_rejected_rebuild_leaves_the_lake_as_it_was(spark, sf_small, scratch_dir):
    from gridlake.plans.ingest import ingest_manifest
    from gridlake.plans.inputs import RawInputs

    lake = Lake(spark, os.path.join(scratch_dir, "lake"))
    before = {r["table_name"]: r["row_count"] for r in ingest_manifest(lake, RawInputs(spark, sf_small)).counts.collect()}
    assert before["grid_values"] > 0 and before["regions"] > 0
    # the same inputs, but one region code delivered twice
    bad = os.path.join(scratch_dir, "bad_inputs")
    for name in schemas.INPUTS:
        df = spark.read.schema(schemas.INPUTS[name]).parquet(os.path.join(sf_small, f"{name}.parquet"))
        if name == "region_shapes":
            df = df.unionByName(df.limit(1))
        df.coalesce(1).write.parquet(os.path.join(bad, f"{name}.parquet"))
    with pytest.raises(LoadRejected):
        ingest_manifest(lake, RawInputs(spark, bad))
    after = {t: lake.read(t).count() for t in before}
    assert after == before


def test_the_same_batch_twice_is_rejected_the_second_time(spark, scratch_dir):
    lake = _lake(spark, scratch_dir)
    batch = _facts(spark, [("t2m", 201701, D1, 40.0, 0.0, 1.0), ("tp", 201701, D1, 40.0, 5.0, 0.0)])
    assert lake.append_checked(batch).count() == 0
    again = lake.append_checked(batch).collect()
    assert sorted((r["kind"], r["var_name"]) for r in again) == [("stored_duplicate", "t2m"), ("stored_duplicate", "tp")]
    assert lake.read("grid_values").count() == 2


def test_load_reports_drops_and_needs_registered_variables(spark, sf_small, scratch_dir):
    from gridlake.operators.filters import UnknownVariable
    from gridlake.plans.ingest import load_grid_values, validation_counts
    from gridlake.plans.inputs import RawInputs

    raw = RawInputs(spark, sf_small)
    lake = Lake(spark, os.path.join(scratch_dir, "lake"))
    lake.append("var_types", raw.var_types().where(F.col("name") != "tp"))
    with pytest.raises(UnknownVariable):
        load_grid_values(lake, raw)
    assert lake.read("grid_values").count() == 0
    lake.append("var_types", raw.var_types().where(F.col("name") == "tp"))
    report = load_grid_values(lake, raw)
    checks = {r["check"]: r["n"] for r in validation_counts(raw).collect()}
    assert report.dropped == {"missing": checks["missing_value"], "off_grid": checks["off_grid_cell"]}
    conflicts = spark.read.parquet(report.conflicts_path)
    assert conflicts.count() == checks["conflicting_key"] - _off_grid_conflicts(raw)


def _off_grid_conflicts(raw):
    """Conflicting keys among off-grid cells: counted by validation, not loaded."""
    from gridlake.operators import dimensions as dims
    from gridlake.operators import facts as fx

    rows = dims.grid_flags(raw.grid_rows(), raw.lat_axis, raw.lon_axis).where(fx.present("value") & ~F.col("on_grid"))
    keys = fx.with_day(rows).groupBy(*fx.GRID_KEY).agg(F.count_distinct("value").alias("nv"))
    return keys.where("nv >= 2").count()
