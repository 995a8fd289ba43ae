"""Time axes: unions of axes, month spines and yearly-to-monthly expansion."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlake.functions.timeparts import month_starts_between
from gridlake.sources.tables import nan_to_null


def month_spine(yearly: DataFrame, column: str = "time") -> DataFrame:
    """Month starts from January of the first year to December of the last.

    Column: month_start (date).
    """
    bounds = yearly.agg(F.min(F.year(column)).alias("y0"), F.max(F.year(column)).alias("y1"))
    return bounds.where(F.col("y0").isNotNull()).select(
        F.explode(
            month_starts_between(
                F.make_date("y0", F.lit(1), F.lit(1)), F.make_date("y1", F.lit(12), F.lit(1))
            )
        ).alias("month_start")
    )


def union_time_axes(axes: list[tuple[DataFrame, bool]], column: str = "time") -> DataFrame:
    """Sorted distinct union of time axes; yearly ones become month starts.

    Time of day is kept for the non-yearly axes.  Columns: position (from 0),
    time (timestamp_ntz).
    """
    parts = []
    for df, yearly in axes:
        if yearly:
            parts.append(month_spine(df, column).select(F.col("month_start").cast("timestamp_ntz").alias("time")))
        else:
            parts.append(df.select(F.col(column).alias("time")))
    if not parts:
        raise ValueError("no time axes given")
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    u = u.where(F.col("time").isNotNull()).distinct()
    return u.select(
        (F.row_number().over(Window.orderBy("time")) - 1).cast("long").alias("position"), "time"
    )


def monthly_source_pairs(source_times: DataFrame, column: str = "time") -> DataFrame:
    """For each month, the latest source stamp not after it (backward as-of).

    Months run from day 1 of the first stamp's month, at that stamp's time of
    day, through December of the last stamp's year.  The distinct stamps and
    the months are both small (bounded by the calendar), so the as-of match
    is a window over their merged timeline rather than a range join.
    Columns: month_ts (timestamp_ntz), month (date), src_time.
    """
    stamps = source_times.select(F.col(column).alias("ts")).where(F.col("ts").isNotNull()).distinct()
    b = stamps.agg(F.min("ts").alias("t0"), F.max("ts").alias("t1"))
    start = F.make_timestamp_ntz(
        F.year("t0"), F.month("t0"), F.lit(1), F.hour("t0"), F.minute("t0"), F.second("t0")
    )
    end = F.make_timestamp_ntz(
        F.year("t1"), F.lit(12), F.lit(1), F.hour("t0"), F.minute("t0"), F.second("t0")
    )
    months = b.where(F.col("t0").isNotNull()).select(
        F.explode(
            F.when(start <= end, F.sequence(start, end, F.expr("INTERVAL 1 MONTH"))).otherwise(
                F.array().cast("array<timestamp_ntz>")
            )
        ).alias("ts")
    )
    timeline = stamps.select("ts", F.col("ts").alias("src"), F.lit(0).alias("is_month")).unionByName(
        months.select("ts", F.lit(None).cast("timestamp_ntz").alias("src"), F.lit(1).alias("is_month"))
    )
    w = Window.orderBy("ts", "is_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    matched = timeline.select(
        "ts", "is_month", F.last("src", ignorenulls=True).over(w).alias("src_time")
    )
    return matched.where(F.col("is_month") == 1).select(
        F.col("ts").alias("month_ts"), F.to_date("ts").alias("month"), "src_time"
    )


def yearly_to_monthly(cube: DataFrame, value: str) -> DataFrame:
    """Expand yearly slices to months, each month copying its latest slice.

    Every cell of the cube appears for every month; a cell missing (NaN,
    NULL or absent) in the matched slice is NULL -- it is not filled from an
    earlier year.  Within a slice repeated rows count once and the greatest
    src_file wins.  Columns: month (date), latitude, longitude, value.
    """
    pairs = monthly_source_pairs(cube)
    months = [r["month"] for r in pairs.select("month").orderBy("month").collect()]
    slices = cube.groupBy("time", "latitude", "longitude").agg(
        F.max_by(nan_to_null(F.col(value)), F.col("src_file")).alias("value")
    )
    cells = cube.select("latitude", "longitude").distinct()
    month_cells = cells.select(
        "latitude", "longitude", F.explode(F.array(*[F.lit(m) for m in months]).cast("array<date>")).alias("month")
    )
    # the pairs frame has one row per month: bounded by the calendar
    with_src = month_cells.join(F.broadcast(pairs.select("month", "src_time")), "month")
    return with_src.join(
        slices.withColumnRenamed("time", "src_time"), ["src_time", "latitude", "longitude"], "left"
    ).select("month", "latitude", "longitude", "value")
