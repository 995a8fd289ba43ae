"""Loading NetCDF files: layouts, packing, missing values and damage.

The files are written by the tests, with made-up numbers.
"""

from __future__ import annotations

import datetime as dt
import struct

import numpy as np
import pyarrow as pa
import pytest

from gridlake.plans import ingest, jobs
from gridlake.plans.lake import Lake
from gridlake.sources import netcdf

LAT, LON = np.array([51.5, 50.0], "f4"), np.array([-1.25, 0.0, 2.5])
SCHEMA = "path string, content binary, declared array<struct<name: string, unit: string, description: string>>"
NAN = float("nan")


def cube_file(units="days since 2001-02-27", times=(0, 2), order=("time", "latitude", "longitude"), **variables) -> bytes:
    dims = {"time": len(times), "latitude": 2, "longitude": 3}
    axes = {
        "time": (["time"], {"units": units}, np.array(times, "i4")),
        "latitude": (["latitude"], {}, LAT),
        "longitude": (["longitude"], {}, LON),
    }
    turn = [("time", "latitude", "longitude").index(d) for d in order]
    laid = {n: (list(order), notes, np.ascontiguousarray(x.transpose(turn))) for n, (notes, x) in variables.items()}
    return netcdf.write_classic(dims, {"title": "made up"}, axes | laid)


def by_records(frost: np.ndarray) -> bytes:
    """A file whose times are records, each followed by that time's numbers."""
    one = {"time": 1, "latitude": 2, "longitude": 3}
    plain = netcdf.write_classic(
        one, {}, {
            "latitude": (["latitude"], {}, LAT), "longitude": (["longitude"], {}, LON),
            "time": (["time"], {"units": "hours since 2001-03-01 06:00"}, np.array([0], "i4")),
            "frost": (["time", "latitude", "longitude"], {}, frost[:1]),
        },
    )
    records = b"".join(struct.pack(">i", 24 * i) + x.astype(">f8").tobytes() for i, x in enumerate(frost))
    head = plain[: -(4 + 48)].replace(b"\0\0\0\x04time\0\0\0\x01", b"\0\0\0\x04time\0\0\0\0", 1)
    return head[:4] + struct.pack(">I", len(frost)) + head[8:] + records


def load(spark, folder, rows):
    lake = Lake(spark, f"{folder}/lake", new=True)
    bad = ingest.load_declared_files(lake, spark.createDataFrame(rows, SCHEMA))
    facts = {(r.var_name, str(r.obs_date), r.latitude, r.longitude): r.value for r in lake.read("grid_values").collect()}
    return lake, facts, {r.path: r.reason for r in bad.collect()}


@pytest.mark.parametrize("order", [("time", "latitude", "longitude"), ("longitude", "time", "latitude")])
@pytest.mark.parametrize("most", [16, 1_000_000])
def test_packed_numbers_in_any_order_of_dimensions(spark, scratch_dir, monkeypatch, order, most):
    monkeypatch.setattr(netcdf, "RANGE_BYTES", most)
    stored = np.arange(12, dtype="i2").reshape(2, 2, 3)
    notes = {"scale_factor": np.array([0.5]), "add_offset": np.array([10.0]), "_FillValue": np.array([4], "i2")}
    content = cube_file(order=order, dew=(notes, stored), hidden=({}, stored))
    lake, facts, bad = load(spark, scratch_dir, [("a.nc", content, [("dew", "K", "dew point")] * 2)])
    days = ["2001-02-27", "2001-03-01"]
    expected = {
        ("dew", days[t], float(LAT[i]), float(LON[j])): 10 + 0.5 * stored[t, i, j]
        for t, i, j in np.ndindex(2, 2, 3) if stored[t, i, j] != 4
    }
    assert facts == expected and not bad
    assert [tuple(r) for r in lake.read("var_types").collect()] == [(1, "dew", "K", "dew point")]


def test_records_and_later_files_win(spark, scratch_dir):
    old, new = np.arange(12.0).reshape(2, 2, 3), np.full((1, 2, 3), NAN)
    new[0, 0] = [np.inf, 0, -7]
    later = cube_file("seconds since 2001-03-02", (3600,), frost=({"missing_value": np.array([-7.0])}, new))
    rows = [("b.nc", later, [("frost", "1", None)]), ("a.nc", by_records(old), [("frost", "2", None), ("gone", None, None)])]
    lake, facts, bad = load(spark, scratch_dir, rows)
    expected = {
        ("frost", f"2001-03-0{t + 1}", float(LAT[i]), float(LON[j])): old[t, i, j] for t, i, j in np.ndindex(2, 2, 3)
    }
    expected[("frost", "2001-03-02", 51.5, -1.25)], expected[("frost", "2001-03-02", 51.5, 0.0)] = np.inf, 0.0
    assert facts == expected and not bad
    absent = spark.read.parquet(f"{lake.root}/_quarantine/absent_variables").collect()
    assert [tuple(r) for r in absent] == [("a.nc", "gone")]
    assert {r.name: r.unit for r in lake.read("var_types").collect()} == {"frost": "2", "gone": None}


def test_damaged_files_are_set_aside_with_a_reason(spark, scratch_dir, monkeypatch):
    good = cube_file(dew=({"note": "x" * 500}, np.ones((2, 2, 3))))
    monkeypatch.setattr(netcdf, "HEADER_BYTES", 300)  # so that the header needs the whole file
    rows = [("good", good), ("short", good[:-9]), ("head", good[:90]), ("empty", b""), ("other", b"\x89HDF" + good)]
    rows += [("undated", cube_file("months", dew=({}, np.ones((2, 2, 3)))))]
    _, facts, bad = load(spark, scratch_dir, [(*r, [("dew", "K", None)]) for r in rows] + [("null", None, None)])
    assert len(facts) == 12 and bad == {
        "short": "cut off", "head": "cut off in its header", "empty": "not a classic NetCDF file",
        "other": "not a classic NetCDF file", "undated": "time without readable units",
        "null": "without content",
    }


def test_files_are_planned_once(spark):
    files = spark.createDataFrame([("a.nc", cube_file(dew=({}, np.ones((2, 2, 3)))), [("dew", "K", None)])], SCHEMA)
    steps = netcdf.declared_values(files)._jdf.queryExecution().executedPlan().toString()
    assert steps.count("ArrowEvalPython") == 2  # by the start of a file, and by all of it if its header is long


def test_many_numbers_are_decoded_in_parts():
    stored = np.arange(120_000, dtype=">i4")
    axes = [np.arange(3, dtype=">i4"), np.arange(200, dtype=">f8"), np.arange(300, dtype=">f4")]
    row = {
        "path": "a.nc", "units": "days since 1970-01-01", "name": "dew", "dtype": ">i4", "order": [0, 1, 2], "scale": 0.5,
        "shift": 1.0, "marks": [70_000.0], "first": 60_000, "data": stored.tobytes(),
        "axes": [{"dtype": a.dtype.str, "data": [a.tobytes()]} for a in axes],
    }
    parts = list(netcdf.decode([pa.RecordBatch.from_pylist([row])]))
    assert max(p.num_rows for p in parts) <= 50_000
    found = pa.Table.from_batches(parts).drop_columns(["src_file", "var_name"]).to_pydict()
    kept = np.delete(np.arange(120_000), 70_000)
    day, latitude, longitude = np.unravel_index(60_000 + kept, (3, 200, 300))
    assert found["time"] == [dt.datetime(1970, 1, 1 + d) for d in day.tolist()]
    assert found["latitude"] == latitude.tolist() and found["longitude"] == longitude.tolist()
    assert found["value"] == (1 + 0.5 * kept).tolist()


def test_delivered_files_give_one_fact_per_key(spark, sf_small):
    facts = jobs.load_declared_files_job(spark, sf_small)
    n = facts.count()
    assert n and n == facts.select("var_name", "obs_date", "latitude", "longitude").distinct().count()
    names = {r.var_name for r in facts.select("var_name").distinct().collect()}
    assert {"ro", "trap_count", "Trap-Days", "t2m"} <= names and "wind" not in names
    assert facts.where("obs_date < date'2015-01-01'").count() == 0
    assert facts.agg({"obs_date": "max"}).first()[0] < dt.date(2022, 1, 1)
