"""Maps written as NetCDF files and read back."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from gridlake.sources import netcdf, netcdf_maps

MARCH, APRIL = dt.date(2018, 3, 1), dt.date(2018, 4, 1)
LATITUDES, LONGITUDES = [-10.5, 0.1], [-20.0, 0.0, 20.0]
ATTRIBUTES = {"source": "test", "created_at": "now"}
ROWS = [("dew/frost", MARCH, 0, 1.5), ("dew/frost", MARCH, 5, float("-inf")), ("dew/frost", APRIL, 4, 0.0), ("ice", MARCH, 1, 2.0)]


def write(spark, rows, path) -> None:
    notes = {"dew/frost": {"unit": "K", "description": "grüner Tau"}, "ice": {"unit": "", "description": None}}
    maps = spark.createDataFrame(rows, netcdf_maps.MAP_VALUE)
    netcdf_maps.write_maps(maps, path, LATITUDES, LONGITUDES, notes, ATTRIBUTES)


@pytest.mark.parametrize("scheme", ["", "file:", "file://"])
def test_maps_are_read_back_equal(spark, scratch_dir, scheme):
    write(spark, ROWS, f"{scheme}{scratch_dir}/maps")
    assert sorted(os.listdir(f"{scratch_dir}/maps")) == [
        "dew%2Ffrost_2018-03-01.nc", "dew%2Ffrost_2018-04-01.nc", "ice_2018-03-01.nc"
    ]
    files = spark.read.format("binaryFile").load(f"{scratch_dir}/maps").select("path", "content")
    listed = sorted(map(tuple, netcdf_maps.list_maps(files).collect()))
    names = ["created_at", "source"]
    assert listed == [
        ("dew/frost", 201803, "K", "grüner Tau", names, 2, 3, 2, float("-inf"), 1.5),
        ("dew/frost", 201804, "K", "grüner Tau", names, 2, 3, 1, 0.0, 0.0),
        ("ice", 201803, "", None, names, 2, 3, 1, 2.0, 2.0),
    ]
    declared = "array(named_struct('name', 'dew/frost', 'unit', '', 'description', ''), named_struct('name', 'ice', 'unit', '', 'description', ''))"
    values = netcdf.declared_values(files.selectExpr("path", "content", f"{declared} as declared")).collect()
    place = {(a, b): i * len(LONGITUDES) + j for i, a in enumerate(LATITUDES) for j, b in enumerate(LONGITUDES)}
    assert sorted((r.var_name, r.time.date(), place[r.latitude, r.longitude], r.value) for r in values) == sorted(ROWS)


def test_a_failed_write_leaves_no_file(spark, scratch_dir):
    write(spark, ROWS[:1], f"{scratch_dir}/maps")
    with pytest.raises(Exception, match="out of bounds"):
        write(spark, [*ROWS, ("snow", APRIL, 6, 1.0)], f"{scratch_dir}/maps")  # the grid has six cells
    assert os.listdir(f"{scratch_dir}/maps") == ["dew%2Ffrost_2018-03-01.nc"]


def test_no_rows_give_an_empty_folder(spark, scratch_dir):
    write(spark, [], f"{scratch_dir}/maps")
    assert os.listdir(f"{scratch_dir}/maps") == []
