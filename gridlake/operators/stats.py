"""Aggregate reports over stored facts: coverage, zonal means, sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# relative rank error of percentile_approx is 1 / accuracy
QUANTILE_ACCURACY = 10_000
# relative standard deviation of the distinct-count sketch
SKETCH_BITS = 16


def monthly_coverage(facts: DataFrame, n_grid: int) -> DataFrame:
    """Per variable and month: days with facts, cells with facts, share of the grid."""
    cell = F.struct("latitude", "longitude")
    out = facts.groupBy("var_name", "ym").agg(
        F.count_distinct("obs_date").alias("n_days"), F.count_distinct(cell).alias("n_cells")
    )
    return out.select(
        "var_name",
        "ym",
        "n_days",
        "n_cells",
        F.lit(n_grid).cast("long").alias("n_grid"),
        (F.col("n_cells") / F.lit(n_grid)).alias("coverage"),
    )


def month_start_facts(facts: DataFrame) -> DataFrame:
    """Facts dated the first day of their month."""
    return facts.where(F.dayofmonth("obs_date") == 1)


def approx_quantiles(facts: DataFrame, probs=(0.5, 0.9)) -> DataFrame:
    """Exact count and approximate quantiles of values per month.

    ``percentile_approx`` keeps a mergeable sketch per task, so no month's
    values are ever gathered in one place.  Columns: ym, n, p50, p90.
    """
    q = F.percentile_approx("value", list(probs), QUANTILE_ACCURACY)
    out = facts.groupBy("ym").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("ym", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def approx_distinct_cells(facts: DataFrame) -> DataFrame:
    """Approximate count of distinct cells with a fact, per variable.

    The sketch holds small sets as they are, so small counts are exact.
    """
    cell = F.xxhash64("latitude", "longitude")
    return facts.groupBy("var_name").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(cell, F.lit(SKETCH_BITS))).alias("approx_cells")
    )


def zonal_means(facts: DataFrame, membership: DataFrame) -> DataFrame:
    """Mean value over each region's member points, per variable and month.

    ``membership`` has nuts_id, latitude, longitude.  Points without a fact
    are left out.  Columns: nuts_id, var_name, ym, n_cells, mean_value.
    """
    j = facts.join(membership.select("nuts_id", "latitude", "longitude"), ["latitude", "longitude"])
    return j.groupBy("nuts_id", "var_name", "ym").agg(
        F.count(F.lit(1)).alias("n_cells"), F.avg("value").alias("mean_value")
    )


def season_length(facts: DataFrame, threshold: float = 1.0) -> DataFrame:
    """Per cell and year: months with a value, months at or above ``threshold``.

    ``facts`` are month-start facts of one variable (e.g. R0, where 1 marks
    sustained transmission).  first_month and last_month bound the months at
    or above the threshold (NULL when there are none).  Columns: latitude,
    longitude, year, n_months, season_months, first_month, last_month.
    """
    hot = F.col("value") >= F.lit(threshold)
    month = F.month("obs_date")
    return facts.groupBy("latitude", "longitude", F.year("obs_date").alias("year")).agg(
        F.count(F.lit(1)).alias("n_months"),
        F.count_if(hot).alias("season_months"),
        F.min(F.when(hot, month)).alias("first_month"),
        F.max(F.when(hot, month)).alias("last_month"),
    )


def monthly_anomalies(facts: DataFrame) -> DataFrame:
    """Each month-start fact against its cell's mean for the same calendar month.

    The climatology is a window mean per (cell, calendar month), so the facts are
    read and shuffled once.  Columns: latitude, longitude, ym, value, climatology,
    anomaly.
    """
    same_month = Window.partitionBy("latitude", "longitude", F.month("obs_date"))
    return facts.withColumn("climatology", F.avg("value").over(same_month)).select(
        "latitude",
        "longitude",
        "ym",
        "value",
        "climatology",
        (F.col("value") - F.col("climatology")).alias("anomaly"),
    )


def rollup_check(facts: DataFrame) -> DataFrame:
    """Each parent region's value against the mean of its direct children.

    ``facts`` have nuts_id, ym, value (one per region and month).  A child
    is a code one character longer that starts with the parent's code; the
    parent key is derived from the child's code, so the pairing is an
    equi-join and never compares all regions with each other.  Columns:
    nuts_id, ym, value, children_mean, n_children, diff.
    """
    child = facts.where(F.length("nuts_id") > 2).select(
        F.expr("substring(nuts_id, 1, length(nuts_id) - 1)").alias("nuts_id"), "ym", F.col("value").alias("cv")
    )
    kids = child.groupBy("nuts_id", "ym").agg(
        F.avg("cv").alias("children_mean"), F.count(F.lit(1)).alias("n_children")
    )
    return facts.select("nuts_id", "ym", "value").join(kids, ["nuts_id", "ym"]).select(
        "nuts_id", "ym", "value", "children_mean", "n_children",
        (F.col("value") - F.col("children_mean")).alias("diff"),
    )


def regional_season_length(season: DataFrame, membership: DataFrame) -> DataFrame:
    """Per region and year, the transmission season over the region's grid points.

    ``season`` is the output of :func:`season_length`; ``membership`` has
    nuts_id, latitude, longitude.  Only member points with facts that year
    count.  Columns: nuts_id, year, n_cells, mean_season_months,
    max_season_months.
    """
    j = season.join(membership.select("nuts_id", "latitude", "longitude"), ["latitude", "longitude"])
    return j.groupBy("nuts_id", "year").agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.avg("season_months").alias("mean_season_months"),
        F.max("season_months").alias("max_season_months"),
    )
