"""Time literals under another Python time zone, and tall connected areas."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import functions as F

from gridlake.functions.timeparts import stamp
from gridlake.operators.clusters import connected_areas


def test_time_literals_ignore_the_zone_of_the_python_process(spark, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        month = spark.sql("SELECT TIMESTAMP_NTZ '2017-06-01 00:00:00' AS time")
        assert month.where(F.col("time") == stamp(dt.datetime(2017, 6, 1))).count() == 1
    finally:
        monkeypatch.undo()
        time.tzset()


def test_tall_arch_is_one_area(spark):
    height = 400  # two one-cell columns that meet only at the top
    cells = [(201706, 3 * y + x, y, x) for y in range(height) for x in (0, 2)]
    cells.append((201706, 3 * (height - 1) + 1, height - 1, 1))
    table = spark.createDataFrame(cells, "ym int, grid_id long, lat_pos long, lon_pos long")
    found = connected_areas(table).collect()
    assert len(found) == len(cells) and {r.cluster_id for r in found} == {0}
