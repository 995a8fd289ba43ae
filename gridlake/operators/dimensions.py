"""Dimensions of the lake: grid axes and points, days and variables.

Dimension tables decide which cells, days and variables exist.  They are
small next to the facts (a grid axis has one row per distinct coordinate,
days are bounded by the calendar, variables by the manifest), which is what
makes them safe to broadcast into fact joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlake.functions.geo import point_ewkt
from gridlake.functions.timeparts import month_starts_between, normalize_to_day

# largest axis or dimension (in rows) that is shipped to every task as a broadcast
BROADCAST_ROWS = 2_000_000


def sized_broadcast(df: DataFrame, n_rows: int) -> DataFrame:
    """Broadcast ``df`` only when its known row count is below the limit."""
    return F.broadcast(df) if n_rows <= BROADCAST_ROWS else df


def axis(cube: DataFrame, column: str, position: str) -> DataFrame:
    """Distinct ascending values of one coordinate with positions from 0.

    The distinct runs as a partial aggregate on every task; only the few
    distinct values reach the single-partition ranking window.
    """
    values = cube.select(column).where(F.col(column).isNotNull()).distinct()
    return values.select(
        F.col(column),
        (F.row_number().over(Window.orderBy(column)) - 1).cast("int").alias(position),
    )


def grid_axes(cube: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Latitude and longitude axes of a cube: (latitude, lat_pos), (longitude, lon_pos)."""
    return axis(cube, "latitude", "lat_pos"), axis(cube, "longitude", "lon_pos")


def on_grid(facts: DataFrame, lat_axis: DataFrame, lon_axis: DataFrame) -> DataFrame:
    """Keep rows whose latitude and longitude are both exact grid coordinates.

    A grid point is any combination of an axis latitude and an axis
    longitude, so two semi-joins against the 1-D axes replace a join against
    the full product of points.  The axes are counted first and broadcast
    only below :data:`BROADCAST_ROWS`; the facts are never shuffled for them.
    """
    lat = lat_axis.select("latitude")
    lon = lon_axis.select("longitude")
    return facts.join(sized_broadcast(lat, lat.count()), "latitude", "left_semi").join(
        sized_broadcast(lon, lon.count()), "longitude", "left_semi"
    )


def grid_flags(rows: DataFrame, lat_axis: DataFrame, lon_axis: DataFrame) -> DataFrame:
    """Add ``on_grid`` (both coordinates on the axes) without dropping rows.

    Same size-checked broadcast as :func:`on_grid`, as left joins.
    """
    lat = lat_axis.select("latitude", F.lit(True).alias("_lat_ok"))
    lon = lon_axis.select("longitude", F.lit(True).alias("_lon_ok"))
    j = rows.join(sized_broadcast(lat, lat.count()), "latitude", "left").join(
        sized_broadcast(lon, lon.count()), "longitude", "left"
    )
    flag = F.col("_lat_ok").isNotNull() & F.col("_lon_ok").isNotNull()
    return j.withColumn("on_grid", flag).drop("_lat_ok", "_lon_ok").select(*rows.columns, "on_grid")


def grid_cells(spark: SparkSession, lat_axis: DataFrame, lon_axis: DataFrame) -> DataFrame:
    """Every (latitude, longitude) pair, latitude-major, with axis positions.

    The product is generated from ``spark.range`` over cell indexes and the
    coordinates are attached by equi-joins on axis positions, so the cells
    are produced in parallel across tasks, never by a cross join.
    Columns: cell_index, lat_pos, lon_pos, latitude, longitude.
    """
    lat_axis = lat_axis.cache()
    lon_axis = lon_axis.cache()
    n_lat = lat_axis.count()
    n_lon = lon_axis.count()
    cells = spark.range(n_lat * n_lon).select(
        F.col("id").alias("cell_index"),
        (F.col("id") / F.lit(n_lon)).cast("long").cast("int").alias("lat_pos"),
        (F.col("id") % F.lit(n_lon)).cast("int").alias("lon_pos"),
    )
    return (
        cells.join(sized_broadcast(lat_axis, n_lat), "lat_pos")
        .join(sized_broadcast(lon_axis, n_lon), "lon_pos")
        .select("cell_index", "lat_pos", "lon_pos", "latitude", "longitude")
    )


def grid_points(spark: SparkSession, lat_axis: DataFrame, lon_axis: DataFrame) -> DataFrame:
    """Stored grid points: id (cell index + 1), latitude, longitude, point text."""
    return grid_cells(spark, lat_axis, lon_axis).select(
        (F.col("cell_index") + 1).alias("id"),
        "latitude",
        "longitude",
        point_ewkt(F.col("longitude"), F.col("latitude")).alias("ewkt"),
    )


def yearly_month_starts(yearly_times: DataFrame, column: str = "time") -> DataFrame:
    """Every month start from January of the first year to December of the last.

    Gap years inside the range are included.  Column: month_start (date).
    """
    bounds = yearly_times.agg(
        F.min(F.year(column)).alias("y0"), F.max(F.year(column)).alias("y1")
    ).where(F.col("y0").isNotNull())
    return bounds.select(
        F.explode(
            month_starts_between(F.make_date("y0", F.lit(1), F.lit(1)), F.make_date("y1", F.lit(12), F.lit(1)))
        ).alias("month_start")
    )


def day_axis(daily_sources: list[DataFrame], yearly_source: DataFrame | None) -> DataFrame:
    """Distinct days of the daily/monthly sources plus the yearly source's months.

    Days are deduplicated after the time of day is dropped, so two stamps on
    one day make one day.  Column: obs_date.
    """
    days = None
    for df in daily_sources:
        d = df.select(normalize_to_day(F.col("time")).alias("obs_date"))
        days = d if days is None else days.unionByName(d)
    if yearly_source is not None:
        m = yearly_month_starts(yearly_source).select(F.col("month_start").alias("obs_date"))
        days = m if days is None else days.unionByName(m)
    return days.where(F.col("obs_date").isNotNull()).distinct()


def time_points(days: DataFrame) -> DataFrame:
    """Numbered days: id from 1 in ascending date order, with date parts.

    Days are bounded by the calendar (a few thousand rows for decades), so
    the global ranking window is cheap.
    """
    d = F.col("obs_date")
    return days.select(
        F.row_number().over(Window.orderBy("obs_date")).cast("int").alias("id"),
        d,
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
    )


def flatten_variables(manifest: DataFrame) -> DataFrame:
    """One row per variable element of the manifest, in declaration order.

    Columns: entry_id, pos (position in the entry's list), first_type (type
    of the entry's first variable, which routes the file), type, name, unit,
    grid, level, description.
    """
    return manifest.select(
        "entry_id",
        F.try_element_at(F.col("var_name"), F.lit(1))["type"].alias("first_type"),
        F.posexplode("var_name").alias("pos", "v"),
    ).select("entry_id", "pos", "first_type", "v.*")


def first_declarations(flat: DataFrame) -> DataFrame:
    """First declaration per variable name, by entry id then list position.

    An aggregate (``min_by``) rather than a window, so repeated names are
    combined on each task before the shuffle.
    Columns: name, type, unit, description, first_entry_id, first_pos.
    """
    order = F.struct("entry_id", "pos")
    first = F.min_by(F.struct("type", "unit", "description", "entry_id", "pos"), order)
    return flat.groupBy("name").agg(first.alias("f")).select(
        "name",
        F.col("f.type").alias("type"),
        F.col("f.unit").alias("unit"),
        F.col("f.description").alias("description"),
        F.col("f.entry_id").alias("first_entry_id"),
        F.col("f.pos").alias("first_pos"),
    )


def loadable_variables(manifest: DataFrame) -> DataFrame:
    """Variables of every entry except shape definitions, first declaration winning.

    Columns: id (from 1 in order of first declaration), name, unit, description.
    """
    flat = flatten_variables(manifest).where(~F.col("first_type").eqNullSafe("definition"))
    first = first_declarations(flat)
    return first.select(
        F.row_number().over(Window.orderBy("first_entry_id", "first_pos")).cast("int").alias("id"),
        "name",
        "unit",
        "description",
    )


def assign_ids_after(existing: DataFrame, candidates: DataFrame, key: str) -> DataFrame:
    """Number new keys after the highest existing id, in ascending key order.

    ``existing`` has (key, id); ``candidates`` has (key).  Existing rows keep
    their id.  Result columns: key, id.
    """
    new = candidates.select(key).distinct().join(existing.select(key), key, "left_anti")
    max_id = existing.agg(F.max("id")).first()[0] or 0
    numbered = new.select(
        key, (F.lit(max_id) + F.row_number().over(Window.orderBy(key))).cast("int").alias("id")
    )
    return existing.select(key, F.col("id").cast("int")).unionByName(numbered)
