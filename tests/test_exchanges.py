"""Jobs exchange the many facts once, not once for each step."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from gridlake.operators import facts as fx
from gridlake.operators.regrid import regrid
from gridlake.plans import jobs
from gridlake.plans.fact_log import FactLog
from gridlake.plans.lake import Lake, fact_violations
from gridlake.schemas import GRID_POINTS, GRID_VALUES, TIME_POINTS, VAR_TYPES
from gridlake.streaming.ingest import STREAM_GRID_FACTS

DAY = dt.date(2018, 5, 1)


def exchanges(df, columns: str = "") -> int:
    """Exchanges between tasks whose columns match a pattern, broadcasts left out."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return len(re.findall(rf"Exchange (?:hash|range|rebalance|RoundRobin)\w*\([^)]*{columns}", plan))


def test_regridded_copies_stay_in_their_task(spark):
    facts = spark.createDataFrame([("t2m", 201805, DAY, a, b, a + b) for a in (0.0, 2.0) for b in (0.0, 2.0)], GRID_VALUES)
    lat, lon = (spark.createDataFrame([(0.5,), (1.0,)], f"{c} double") for c in ("latitude", "longitude"))
    found = regrid(facts, lat, lon)
    assert exchanges(found, "obs_date.*latitude") == 0
    assert {(r.latitude, r.longitude): r.value for r in found.collect()} == {(a, b): a + b for a in (0.5, 1.0) for b in (0.5, 1.0)}


class Watched(Lake):
    """A lake that counts the exchanges of what it stages and writes."""

    def stage(self, df, name):
        self.counted = {**getattr(self, "counted", {}), name: exchanges(df)}
        return super().stage(df, name)

    def _writer(self, table, df, *how, **more):
        writer = super()._writer(table, df, *how, **more)
        self.counted[table] = exchanges(writer._df)
        return writer


class Deliveries:
    """Two files that tell the same cell, and one cell that comes once."""

    def __init__(self, spark, name):
        at = dt.datetime(2018, 5, 1)
        rows = [("a", at, 1.0, 2.0, name, 5.0), ("b", at, 1.0, 2.0, name, 6.0), ("a", at, 45.0, 2.0, name, 7.0)]
        kinds = "src_file string, time timestamp_ntz, latitude double, longitude double, var_name string, value double"
        self.rows = fx.with_day(spark.createDataFrame(rows, kinds))

    def grid_candidates(self, variables):
        return self.rows.where(self.rows.var_name.isin(variables))


@pytest.mark.parametrize("name", ["tp", "R0"])
def test_first_deliveries_are_exchanged_once(spark, scratch_dir, name):
    lake = Watched(spark, f"{scratch_dir}/lake", new=True)
    late = jobs._store_first_deliveries(lake, Deliveries(spark, name), [name])
    assert lake.counted == {"deliveries": 1, "grid_values": 0}
    assert [(r.latitude, r.value) for r in late.collect()] == [(1.0, 6.0)]
    assert {(r.latitude, r.value) for r in lake.read("grid_values").collect()} == {(1.0, 5.0), (45.0, 7.0)}


def test_stored_facts_are_exchanged_once_to_merge_others(spark, scratch_dir):
    def facts(*rows):
        return spark.createDataFrame([("tp", 201805, DAY, a, 2.0, v) for a, v in rows], GRID_VALUES)

    lake = Watched(spark, f"{scratch_dir}/lake", new=True)
    lake.counted = {}
    lake.append("grid_values", facts((1.0, 5.0), (1.0, 6.0), (45.0, 7.0), (None, 8.0)))
    lake.counted = {}
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if there were many facts
    try:
        changes = lake.merge_grid_facts(facts((1.0, 6.0), (1.0, None), (2.0, 1.0), (None, 9.0)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    # the second exchange is that of the few variables and months
    assert lake.counted == {"incoming": 0, "merged": 2, "grid_values": 0}
    # each stored row of a repeated key meets each new one; a missing latitude equals no other
    assert {(r.latitude, r.old_value, r.new_value) for r in changes.collect()} == {(1.0, 5.0, 6.0), (1.0, 5.0, None), (1.0, 6.0, None)}
    stored = [(r.latitude, r.value) for r in lake.read("grid_values").collect()]
    assert sorted(stored, key=str) == sorted([(1.0, 6.0), (1.0, None), (2.0, 1.0), (45.0, 7.0), (None, 8.0), (None, 9.0)], key=str)


def test_a_batch_of_the_log_is_exchanged_once(spark, scratch_dir):
    log = FactLog(spark, f"{scratch_dir}/facts", STREAM_GRID_FACTS, fx.GRID_KEY, ["var_name", "ym"])
    laid_out = log.laid_out(Deliveries(spark, "tp").rows)
    assert exchanges(laid_out) == 1
    assert {(r.latitude, r.value) for r in laid_out.collect()} == {(1.0, 6.0), (45.0, 7.0)}


def test_keys_of_a_batch_are_counted_once(spark, monkeypatch):
    monkeypatch.setattr("gridlake.plans.lake.KEYS_PER_TASK", 1)
    batch = spark.createDataFrame([("tp", 201805, DAY, 1.0, 2.0, v) for v in (3.0, None)], GRID_VALUES)
    tables = [spark.createDataFrame([], s) for s in (GRID_POINTS, TIME_POINTS, VAR_TYPES)]
    found = fact_violations(batch, *tables, batch.limit(1))
    assert exchanges(found, "obs_date.*latitude") == 1
    told = {r.kind: r.n for r in found.collect()}
    orphans = {"orphan_point": 2, "orphan_time": 2, "orphan_variable": 2}
    assert told == {"duplicate": 2, "stored_duplicate": 2, "missing_value": 1, **orphans}
