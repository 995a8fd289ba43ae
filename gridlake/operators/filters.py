"""Selections over dimensions and cubes.

Every predicate here is a plain column expression, so Catalyst pushes
coordinate and date ranges into the Parquet scan and turns predicates on
partition columns (var_name, ym) into partition pruning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlake.operators.facts import present

DEFAULT_VARIABLE = "t2m"
LEVELS = {"NUTS0": 0, "NUTS1": 1, "NUTS2": 2, "NUTS3": 3}

Box = tuple[float, float, float, float]  # north, west, south, east


class QueryRejected(ValueError):
    """A request that names something the lake does not hold."""


class UnknownMonth(QueryRejected):
    """No stored day falls in the requested month."""


class EmptyBox(QueryRejected):
    """No grid point lies inside the requested box."""


class UnknownVariable(QueryRejected):
    """The requested variable is not registered."""


class NoFacts(QueryRejected):
    """The selection holds no facts."""


def month_index(year, month):
    """``year * 100 + month`` for ints or columns."""
    return year * 100 + month


def filter_month_range(
    time_points: DataFrame, start: tuple[int, int], end: tuple[int, int] | None = None
) -> DataFrame:
    """Days whose (year, month) lies between two bounds, both inclusive.

    The day of the month is ignored; no end means the start month only and a
    reversed range selects nothing.
    """
    lo = month_index(*start)
    hi = lo if end is None else month_index(*end)
    ym = month_index(F.col("year"), F.col("month"))
    return time_points.where(ym.between(lo, hi))


def box_predicate(box: Box | None, lat: str = "latitude", lon: str = "longitude"):
    """Inclusive (north, west, south, east) box test, without antimeridian wrap."""
    if box is None:
        return F.lit(True)
    north, west, south, east = box
    return F.col(lat).between(south, north) & F.col(lon).between(west, east)


def filter_bbox(points: DataFrame, box: Box | None) -> DataFrame:
    """Points inside a box (all edges inclusive); ``None`` keeps all."""
    return points.where(box_predicate(box))


def filter_variables(var_types: DataFrame, names: Sequence[str] | None) -> DataFrame:
    """Variables whose name is listed exactly; ``None`` keeps all, ``[]`` none."""
    if names is None:
        return var_types
    if len(names) == 0:
        return var_types.where(F.lit(False))
    return var_types.where(F.col("name").isin(list(names)))


def level_of(label: str) -> int:
    """Hierarchy level 0..3 of a ``NUTS0``..``NUTS3`` label."""
    if label not in LEVELS:
        raise ValueError(f"unknown region level {label!r}; expected one of {sorted(LEVELS)}")
    return LEVELS[label]


def filter_region_level(df: DataFrame, label: str, code: str = "nuts_id") -> DataFrame:
    """Rows whose region code has the label's length (2..5), not its declared level."""
    return df.where(F.length(code) == level_of(label) + 2)


def requested_name(name_col: str = "var_name"):
    """The variable a request means: its name, or t2m when NULL or empty."""
    c = F.col(name_col)
    return F.when(c.isNull() | (c == ""), F.lit(DEFAULT_VARIABLE)).otherwise(c)


def resolve_variable(requests: DataFrame, var_types: DataFrame) -> DataFrame:
    """Each request with the id of the variable it names (NULL when unknown).

    ``var_types`` is bounded by the manifest, so it is broadcast.
    Columns: request_id, var_id.
    """
    v = F.broadcast(var_types.select(F.col("name").alias("_name"), F.col("id").alias("var_id")))
    r = requests.select("request_id", requested_name().alias("_name"))
    return r.join(v, "_name", "left").select("request_id", "var_id")


def drop_missing_cells(cube: DataFrame, value: str) -> DataFrame:
    """Rows whose value is neither NaN nor NULL; zeros and infinities stay."""
    return cube.where(present(value))


def drop_empty_slices(cube: DataFrame, dim: str, value: str) -> DataFrame:
    """Rows of the slices along ``dim`` that hold at least one present value.

    A grouped count joined back (instead of an unpartitioned window) keeps
    the work distributed.
    """
    keep = (
        cube.groupBy(dim)
        .agg(F.count_if(present(value)).alias("_n"))
        .where(F.col("_n") > 0)
        .select(dim)
    )
    return cube.join(keep, dim, "left_semi")


def first_day_per_month(days: DataFrame, date_col: str = "obs_date") -> DataFrame:
    """Earliest stored day of each month.  Columns: ym, obs_date."""
    d = F.col(date_col)
    return days.groupBy(month_index(F.year(d), F.month(d)).alias("ym")).agg(
        F.min(d).alias("obs_date")
    )


def dense_rank_from_zero(col: str):
    """Zero-based dense rank over the whole frame (for small axis frames)."""
    return (F.dense_rank().over(Window.orderBy(col)) - 1).cast("int")
