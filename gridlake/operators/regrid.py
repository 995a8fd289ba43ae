"""Bring facts from one regular grid onto another by bilinear interpolation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlake.functions.timeparts import year_month
from gridlake.operators.components import materialize
from gridlake.operators.dimensions import sized_broadcast

#: Target points that one task works out, about; a day's map is never parted.
POINTS_PER_TASK = 1_000_000


def axis_weights(facts: DataFrame, targets: DataFrame, column: str) -> DataFrame:
    """Which lines of each variable's axis a target line is made of, and in what parts.

    Columns: var_name, ``column`` (the source line), target, weight, needed (1 or 2 lines).
    Targets outside the axis are left out.
    """
    lines = facts.where(~F.isnan(column)).select("var_name", F.col(column).alias("at")).distinct()
    lines = materialize(lines)
    names = [r.var_name for r in lines.select("var_name").distinct().collect()]  # a few variables
    wanted = targets.select(F.explode(F.lit(names).cast("array<string>")).alias("var_name"), F.col(column).alias("at"))
    both = lines.withColumn("line", F.col("at")).unionByName(wanted, allowMissingColumns=True)
    order = Window.partitionBy("var_name").orderBy("at")
    below = F.max("line").over(order.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    above = F.min("line").over(order.rangeBetween(Window.currentRow, Window.unboundedFollowing))
    between = both.select("var_name", "at", "line", below.alias("below"), above.alias("above"))
    between = between.where("line is null and below is not null and above is not null")
    part = F.when(F.col("below") == F.col("above"), 0.0).otherwise(
        (F.col("at") - F.col("below")) / (F.col("above") - F.col("below"))
    )
    ends = F.array(
        F.struct(F.col("below").alias("line"), (1 - part).alias("weight")),
        F.struct(F.col("above").alias("line"), part.alias("weight")),
    )
    used = F.filter(ends, lambda end: end["weight"] > 0)
    return between.select("var_name", F.col("at").alias("target"), F.size(used).alias("needed"), F.explode(used).alias("end")).select(
        "var_name", F.col("end.line").alias(column), "target", F.col("end.weight").alias("weight"), "needed"
    )


def regrid(facts: DataFrame, lat_axis: DataFrame, lon_axis: DataFrame) -> DataFrame:
    """Facts on the grid of ``lat_axis`` and ``lon_axis``, from those of each variable's own grid.

    A target needs the facts at the nearest lines on either side, of the same day; one that lies
    on a line needs that line only.  Targets that lack one of them, or lie outside, give no row.
    Infinite values count as missing.  A fact is copied to the targets around it, so the rows
    grow with the larger one of both grids.  The facts of a day meet in one task before they are
    copied, so the copies stay there.
    """
    finite = materialize(facts.where(F.abs("value") < float("inf")).select("var_name", "obs_date", "latitude", "longitude", "value"))
    maps = finite.select("var_name", "obs_date").distinct().count()
    tasks = 1 + maps * lat_axis.count() * lon_axis.count() // POINTS_PER_TASK
    placed = finite.repartition(tasks, "var_name", "obs_date")
    for column, axis in (("latitude", lat_axis), ("longitude", lon_axis)):
        weights = materialize(axis_weights(finite, axis, column))
        weights = weights.select("var_name", column, *(F.col(c).alias(f"{column}_{c}") for c in ("target", "weight", "needed")))
        placed = placed.join(sized_broadcast(weights, weights.count()), ["var_name", column])
    needed = F.first(F.col("latitude_needed") * F.col("longitude_needed"))
    value = F.sum(F.col("value") * F.col("latitude_weight") * F.col("longitude_weight"))
    found = placed.groupBy("var_name", "obs_date", "latitude_target", "longitude_target").agg(
        value.alias("value"), (F.count("*") == needed).alias("whole")
    )
    return found.where("whole").select(
        "var_name", year_month(F.col("obs_date")).alias("ym"), "obs_date",
        F.col("latitude_target").alias("latitude"), F.col("longitude_target").alias("longitude"), "value",
    )
