"""Estimates of R0 where the model delivered none but climate is known.

The estimate adds up three effects, each fitted to what the ones before leave over: a curve
over temperature, the amount of rain, and the place in the calendar month.  An effect is a
table of means, found with distributed sums; its rows are bounded by steps of the scale or by
blocks of the globe, not by the data.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.operators.components import materialize
from gridlake.operators.stats import month_start_facts

#: Degrees Celsius that the curve reaches; it has a knot at each.
COLDEST, WARMEST = -60, 60
#: Side of the blocks that a place's effect is learned for, in degrees.
BLOCK = 2.5
#: An effect seen on few cells counts little: as if so many more had none.
DOUBT = 5
#: Every so many-th grid point is held back to check the estimates.
HELD_BACK = 11


def cell_months(facts: DataFrame, lat_axis: DataFrame, lon_axis: DataFrame) -> DataFrame:
    """One row for each cell and month with a temperature: ym, grid_id, place, t2m, tp, r0."""
    def value(name: str) -> Column:
        return F.max(F.when(F.col("var_name") == name, F.col("value")))

    wide = month_start_facts(facts).where("var_name in ('t2m', 'tp', 'R0')").groupBy("ym", "latitude", "longitude").agg(
        value("t2m").alias("t2m"), value("tp").alias("tp"), value("R0").alias("r0")
    )
    n_lon = lon_axis.count()
    placed = wide.where("t2m is not null").join(F.broadcast(lat_axis), "latitude").join(F.broadcast(lon_axis), "longitude")
    block = F.struct(F.floor(F.col("latitude") / BLOCK), F.floor(F.col("longitude") / BLOCK), F.col("ym") % 100)
    grid_id = F.col("lat_pos").cast("long") * n_lon + F.col("lon_pos") + 1
    return placed.select("ym", grid_id.alias("grid_id"), F.xxhash64(block).alias("place"), "t2m", "tp", "r0")


def temperature_curve(known: DataFrame) -> np.ndarray:
    """Mean R0 at each whole degree; between known degrees it changes evenly."""
    means = known.groupBy(F.round("warmth").cast("int").alias("degree")).agg(F.avg("r0").alias("mean")).orderBy("degree")
    rows = means.collect()  # one for each knot at most
    if not rows:
        return np.zeros(WARMEST - COLDEST + 2)
    return np.interp(np.arange(COLDEST, WARMEST + 2), *zip(*rows))


def estimate_r0(cells: DataFrame) -> DataFrame:
    """Estimates for all gaps, and for the cells held back as a check.

    ``cells``: as :func:`cell_months` returns them.  Cells held back are never learned from,
    and neither are infinite values.  Missing or infinite rain is an amount of its own.
    Without any R0 to learn from, estimates are 0.
    Columns: ym, grid_id, kind ('gap' or 'check'), actual, estimate.
    """
    held_back = F.col("grid_id") % HELD_BACK == 0
    rain = F.when(F.col("tp") < float("inf"), F.floor(F.log2(1 + F.greatest("tp", F.lit(0.0)))))
    cells = materialize(
        cells.withColumns(
            {
                "warmth": F.least(F.greatest("t2m", F.lit(float(COLDEST))), F.lit(float(WARMEST))),
                "rain": F.coalesce(rain, F.lit(-1)).cast("int"),
                "learn": F.coalesce(~held_back & (F.abs("r0") < float("inf")), F.lit(False)),
            }
        )
    )
    curve = F.lit(temperature_curve(cells.where("learn")).tolist())
    knot = F.floor(F.col("warmth") - COLDEST).cast("int")
    part = F.col("warmth") - COLDEST - knot
    estimated = cells.withColumn("estimate", F.get(curve, knot) * (1 - part) + F.get(curve, knot + 1) * part)
    for effect in ("rain", "place"):
        left = F.sum(F.col("r0") - F.col("estimate")) / (F.count("*") + DOUBT)
        means = materialize(estimated.where("learn").groupBy(effect).agg(left.alias("more")))
        estimated = estimated.join(F.broadcast(means), effect, "left").withColumn(
            "estimate", F.col("estimate") + F.coalesce("more", F.lit(0.0))
        ).drop("more")
    kind = F.when(F.col("r0").isNull(), "gap").when(held_back, "check")
    return estimated.where(kind.isNotNull()).select(
        "ym", "grid_id", kind.alias("kind"), F.col("r0").alias("actual"), F.greatest("estimate", F.lit(0.0)).alias("estimate")
    )
