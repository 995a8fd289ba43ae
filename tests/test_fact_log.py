"""A log of fact batches that is stopped between any two of its steps."""

from __future__ import annotations

import datetime as dt

import pytest

from gridlake.operators.facts import GRID_KEY
from gridlake.plans.fact_log import FactLog
from gridlake.streaming.ingest import STREAM_GRID_FACTS

DAY = dt.date(2018, 4, 1)


class Stopped(RuntimeError):
    """Stands for a job that is killed."""


def fact(cell: float, value: float, src_file: str) -> tuple:
    return ("dew", 201804, DAY, 10.0, float(cell), float(value), src_file, dt.datetime(2018, 4, 1))


@pytest.fixture()
def log(spark, scratch_dir):
    return FactLog(spark, f"{scratch_dir}/facts", STREAM_GRID_FACTS, GRID_KEY, ["var_name", "ym"])


def batch(spark, *rows):
    return spark.createDataFrame(rows, STREAM_GRID_FACTS)


def stored(log: FactLog) -> list[tuple]:
    return sorted((r.longitude, r.value) for r in log.read().collect())


def stop(*_):
    raise Stopped


@pytest.mark.parametrize("step", ["_put", "_commit"])
def test_a_stopped_batch_runs_again(spark, log, monkeypatch, step):
    log.add(batch(spark, fact(0, 1, "a"), fact(1, 1, "a"), fact(1, 1, "a")), "s", 0)
    second = batch(spark, fact(1, 2, "b"), fact(2, 2, "b"))
    with monkeypatch.context() as m, pytest.raises(Stopped):
        m.setattr(log, step, stop)
        log.add(second, "s", 1)
    log.compact()  # must not take an unfinished batch for a finished one
    log.add(second, "s", 1)
    log.add(second, "s", 1)
    assert stored(log) == [(0, 1), (1, 2), (2, 2)]


@pytest.mark.parametrize("step", ["_put", "_note"])
def test_a_stopped_compaction_changes_nothing(spark, log, monkeypatch, step):
    log.add(batch(spark, fact(0, 5, "c"), fact(1, 1, "a")), "s", 0)
    log.add(batch(spark, fact(0, 4, "b")), "other", 7)
    with monkeypatch.context() as m, pytest.raises(Stopped):
        m.setattr(log, step, stop)
        log.compact()
    assert stored(log) == [(0, 5), (1, 1)]
    log.compact()
    log.add(batch(spark, fact(1, 3, "b")), "s", 1)
    log.compact()
    log.add(batch(spark, fact(1, 9, "a")), "s", 2)  # older than what is stored
    assert stored(log) == [(0, 5), (1, 3)]


def test_filters_reach_the_partitions(spark, log):
    log.add(batch(spark, fact(0, 5, "c")), "s", 0)
    log.compact()
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)  # else long filters aren't shown
    plan = log.read().where("var_name = 'dew' and ym = 201804")._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "PartitionFilters" in line]
    assert scans and all("var_name" in s.split("PartitionFilters")[1] and "201804" in s for s in scans)
