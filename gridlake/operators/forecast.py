"""Forecasts of R0 for a coming year, from the seasons of the years before.

A month's forecast is the mean of its latitude band in that calendar month, plus what sets the
cell apart from its band.  How far a cell's own record is believed follows from the data: it
counts little where cells differ less than the years do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.operators.components import materialize
from gridlake.operators.stats import month_start_facts

#: Height of the latitude bands in degrees.
BAND = 2.5


def cell_records(facts: DataFrame, lat_axis: DataFrame, lon_axis: DataFrame) -> DataFrame:
    """Finite values on the first days of months: grid_id, band, ym, month, value."""
    n_lon = lon_axis.count()
    known = month_start_facts(facts).where(F.abs("value") < float("inf"))
    placed = known.join(F.broadcast(lat_axis), "latitude").join(F.broadcast(lon_axis), "longitude")
    grid_id = F.col("lat_pos").cast("long") * n_lon + F.col("lon_pos") + 1
    band = F.floor(F.col("latitude") / BAND)
    return placed.select(grid_id.alias("grid_id"), band.alias("band"), "ym", (F.col("ym") % 100).alias("month"), "value")


def expected_year(history: DataFrame, cells: DataFrame) -> DataFrame:
    """The R0 expected for each of ``cells`` (grid_id, band) in each calendar month.

    Months that a band has no record of take the band's mean.  Columns: grid_id, month, estimate.
    """
    seasons = materialize(history.groupBy("band", "month").agg(F.avg("value").alias("season")))
    bands = seasons.groupBy("band").agg(F.avg("season").alias("any_month"))
    apart = history.join(F.broadcast(seasons), ["band", "month"]).withColumn("apart", F.col("value") - F.col("season"))
    by_cell = materialize(
        apart.groupBy("grid_id").agg(F.count("*").alias("n"), F.sum("apart").alias("total"), F.sum(F.col("apart") ** 2).alias("squares"))
    )
    explained = F.col("total") ** 2 / F.col("n")
    n, cell_count, squares, between = by_cell.agg(F.sum("n"), F.count("*"), F.sum("squares"), F.sum(explained)).first()
    noise = (squares - between) / max(n - cell_count, 1) if n else 0.0
    spread = max(between - cell_count * noise, 0.0) / n if n else 0.0
    trust = spread * F.col("n") / (spread * F.col("n") + noise) if spread else F.lit(0.0)
    effects = by_cell.select("grid_id", (trust * F.col("total") / F.col("n")).alias("effect"))
    months = cells.withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
    joined = months.join(F.broadcast(seasons), ["band", "month"], "left").join(F.broadcast(bands), "band")
    estimate = F.coalesce("season", "any_month") + F.col("effect")
    return joined.join(effects, "grid_id").select("grid_id", "month", F.greatest(estimate, F.lit(0.0)).alias("estimate"))


def forecast_r0(records: DataFrame, year: int) -> DataFrame:
    """Forecasts for ``year`` and, as a check, for the year before it.

    ``records``: as :func:`cell_records` returns them.  Checks are worked out from the years
    before the checked one only.  Cells without a record before that year are left out.
    Columns: ym, grid_id, kind ('check' or 'forecast'), actual (NULL in forecasts), estimate.
    """
    records = materialize(records)
    earlier = records.where(F.col("ym") < (year - 1) * 100)
    cells = earlier.select("grid_id", "band").distinct()
    actual = records.select("grid_id", "ym", F.col("value").alias("actual"))
    found = None
    for kind, of, history in (("check", year - 1, earlier), ("forecast", year, records.where(F.col("ym") < year * 100))):
        expected = expected_year(history, cells).select((F.lit(of * 100) + F.col("month")).alias("ym"), "grid_id", "estimate")
        if kind == "check":
            expected = expected.join(actual, ["grid_id", "ym"], "left")
        else:
            expected = expected.withColumn("actual", F.lit(None).cast("double"))
        told = expected.select("ym", "grid_id", F.lit(kind).alias("kind"), "actual", "estimate")
        found = told if found is None else found.unionByName(told)
    return found
