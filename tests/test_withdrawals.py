"""Deliveries that are taken back, and corrections that reach the regional means."""

from __future__ import annotations

import datetime as dt
from itertools import permutations

import pytest
from test_stored_reports import square

from gridlake import schemas
from gridlake.operators.facts import GRID_KEY
from gridlake.operators.stats import month_start_facts, zonal_means
from gridlake.plans.deliveries import DeliveryLog
from gridlake.plans.lake import Lake
from gridlake.streaming.ingest import STREAM_GRID_FACTS

DAY = dt.date(2018, 4, 1)


class Stopped(RuntimeError):
    """Stands for a job that is killed."""


def stop(*_):
    raise Stopped


def delivered(cell: float, value: float, src_file: str, ym: int = 201804) -> tuple:
    day = dt.date(ym // 100, ym % 100, 1)
    return ("dew", ym, day, 10.0, float(cell), value, src_file, dt.datetime.combine(day, dt.time()))


@pytest.fixture()
def log(spark, scratch_dir):
    log = DeliveryLog(spark, f"{scratch_dir}/facts", STREAM_GRID_FACTS, GRID_KEY, ["var_name", "ym"])
    rows = [
        delivered(0, 1.0, "a"), delivered(0, 2.0, "b"), delivered(0, 2.0, "b"),  # falls back to a
        delivered(1, 5.0, "b"),  # vanishes
        delivered(2, 7.0, "a"), delivered(2, 7.0, "b"),  # replaced by an equal value
        delivered(3, 8.0, "b"), delivered(3, float("inf"), "c"),  # c still wins
        delivered(0, 4.0, "a", 201805),
    ]
    log.add(spark.createDataFrame(rows, STREAM_GRID_FACTS), "load", 0)
    return log


def stored(log: DeliveryLog) -> list[tuple]:
    return sorted((r.ym, r.longitude, r.value) for r in log.read().collect())


BEFORE = [(201804, 0, 2), (201804, 1, 5), (201804, 2, 7), (201804, 3, float("inf")), (201805, 0, 4)]
AFTER = [(201804, 0, 1), (201804, 2, 7), (201804, 3, float("inf")), (201805, 0, 4)]
CHANGES = [(0, "replaced", 2, 1), (1, "removed", 5, None), (2, "replaced", 7, 7)]


@pytest.mark.parametrize("step", ["_report", "_take_out"])
def test_a_stopped_withdrawal_is_completed(spark, log, monkeypatch, step):
    faulty = spark.createDataFrame([("b",), ("b",), ("unknown",)], "src_file string")
    assert stored(log) == BEFORE
    with monkeypatch.context() as m, pytest.raises(Stopped):
        m.setattr(log, step, stop)
        log.withdraw("faulty b", faulty)
    assert stored(log) == BEFORE
    for _ in range(2):  # a repeated call tells the same and changes nothing more
        told = log.withdraw("faulty b", faulty).collect()
        assert sorted((r.longitude, r.change, r.old_value, r.new_value) for r in told) == CHANGES
        assert stored(log) == AFTER


def test_withdrawals_add_up_across_compactions(spark, log):
    log.compact()
    log.withdraw("b", spark.createDataFrame([("b",)], "src_file string"))
    log.compact()
    told = log.withdraw("a", spark.createDataFrame([("a",)], "src_file string")).collect()
    assert sorted((r.ym, r.longitude, r.change) for r in told) == [
        (201804, 0, "removed"), (201804, 2, "removed"), (201805, 0, "removed")
    ]
    assert stored(log) == [(201804, 3, float("inf"))]
    assert log.withdraw("nothing", spark.createDataFrame([], "src_file string")).count() == 0


def test_corrected_means_equal_new_ones_in_any_order(spark, scratch_dir):
    def fact(x: float, value: float, ym: int = 201804) -> tuple:
        return ("dew", ym, dt.date(ym // 100, ym % 100, 1), 0.5, x, value)

    batches = [[fact(0.5, 9.0)], [fact(1.0, 4.0), fact(1.5, 3.0)], [fact(0.5, 1.0, 201805), fact(1.5, 3.0)]]
    for i, order in enumerate(list(permutations(batches))[::2]):
        lake = Lake(spark, f"{scratch_dir}/lake{i}")
        shapes = [(code, 0, code, None, None, None, None, None, square(x)) for code, x in (("QA", 0.0), ("QB", 1.0))]
        lake.load_regions(spark.createDataFrame(shapes, schemas.INPUTS["region_shapes"]))
        points = [(n, 0.5, x, None) for n, x in enumerate((0.5, 1.0, 1.5), 1)]
        lake.append("grid_points", spark.createDataFrame(points, schemas.GRID_POINTS))
        first = [fact(x, 3.0, ym) for x in (0.5, 1.0, 1.5) for ym in (201804, 201805)]
        lake.append("grid_values", spark.createDataFrame(first, schemas.GRID_VALUES))
        lake.index_regions()
        lake.store_region_means()
        for batch in order:
            told = lake.correct_facts(spark.createDataFrame(batch, schemas.GRID_VALUES)).collect()
            if batch is batches[1]:  # only the border point changes, and counts in both regions
                assert sorted((r.nuts_id, r.n_changed, r.n_cells) for r in told) == [("QA", 1, 2), ("QB", 1, 2)]
        anew = zonal_means(month_start_facts(lake.read("grid_values")), lake.region_cells())
        columns = ["nuts_id", "var_name", "ym", "n_cells", "mean_value"]
        assert sorted(lake.region_means().select(*columns).collect()) == sorted(anew.select(*columns).collect())
