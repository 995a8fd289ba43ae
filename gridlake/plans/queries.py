"""End-user read queries over grid and region facts.

Each query takes DataFrames (stored tables or views derived from raw
inputs) and returns a DataFrame.  Error cases are checked in a fixed order
with small, bounded probes (one row or one scalar each), never by
collecting facts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.functions.timeparts import date_from_parts
from gridlake.operators.filters import (
    Box,
    EmptyBox,
    NoFacts,
    UnknownMonth,
    UnknownVariable,
    box_predicate,
    filter_region_level,
    level_of,
    month_index,
    requested_name,
)


def first_time_in_month(time_points: DataFrame, year: int, month: int) -> dt.date | None:
    """Earliest stored day of a month, or ``None`` when the month has none."""
    ym = month_index(F.col("year"), F.col("month"))
    row = time_points.where(ym == month_index(year, month)).agg(F.min("obs_date")).first()
    return row[0]


def first_days_of_requested_months(time_points: DataFrame, requests: DataFrame) -> DataFrame:
    """Earliest stored day of every distinct requested (year, month).

    Columns: year, month, obs_date (NULL for a month without days).
    """
    wanted = requests.select("year", "month").distinct()
    firsts = time_points.groupBy("year", "month").agg(F.min("obs_date").alias("obs_date"))
    return wanted.join(F.broadcast(firsts), ["year", "month"], "left")


def _variable_known(var_types: DataFrame, name: str) -> bool:
    return var_types.where(F.col("name") == name).limit(1).count() > 0


def grid_map(
    facts: DataFrame,
    time_points: DataFrame,
    grid_points: DataFrame,
    var_types: DataFrame,
    year: int,
    month: int,
    box: Box | None = None,
    var_name: str | None = None,
) -> DataFrame:
    """Ordered (latitude, longitude, value) of one variable on one month's first day.

    Errors, in order: unknown month, no grid point in the box, unknown
    variable.  Cells without a fact are left out; no facts is an empty
    result.  On the stored table the variable and month become partition
    filters and the box a pushed Parquet filter.
    """
    day = first_time_in_month(time_points, year, month)
    if day is None:
        raise UnknownMonth(f"no stored day in {year}-{month:02d}")
    if grid_points.where(box_predicate(box)).limit(1).count() == 0:
        raise EmptyBox(f"no grid point inside {box}")
    name = var_name or "t2m"
    if not _variable_known(var_types, name):
        raise UnknownVariable(f"variable {name!r} is not registered")
    return grid_map_rows(facts, name, day, box)


def grid_map_rows(facts: DataFrame, var_name: str, day: dt.date, box: Box | None) -> DataFrame:
    """The map's rows once the day and variable are resolved."""
    ym = day.year * 100 + day.month
    return (
        facts.where(
            (F.col("var_name") == var_name)
            & (F.col("ym") == ym)
            & (F.col("obs_date") == F.lit(day))
            & box_predicate(box)
        )
        .select("latitude", "longitude", "value")
        .orderBy("latitude", "longitude")
    )


def region_map(
    facts: DataFrame,
    time_points: DataFrame,
    var_types: DataFrame,
    year: int,
    month: int,
    var_name: str | None = None,
    level: str = "NUTS2",
) -> DataFrame:
    """Each region's own value for one variable, month and level.

    Level is the code length (NUTS0..NUTS3 = 2..5 characters), not the
    declared level.  Errors, in order: unknown month, unknown variable, no
    facts for the month, a bad level label, no facts at that level.
    """
    day = first_time_in_month(time_points, year, month)
    if day is None:
        raise UnknownMonth(f"no stored day in {year}-{month:02d}")
    name = var_name or "t2m"
    if not _variable_known(var_types, name):
        raise UnknownVariable(f"variable {name!r} is not registered")
    rows = facts.where((F.col("var_name") == name) & (F.col("obs_date") == F.lit(day)))
    if rows.limit(1).count() == 0:
        raise NoFacts(f"no {name} values on {day}")
    level_of(level)
    at_level = filter_region_level(rows, level).select("nuts_id", "value")
    if at_level.limit(1).count() == 0:
        raise NoFacts(f"no {name} values at {level} on {day}")
    return at_level


def _request_keys(requests: DataFrame) -> DataFrame:
    return requests.withColumn(
        "_obs_date", date_from_parts(F.col("year"), F.col("month"), F.lit(1))
    )


def grid_request_keys(requests: DataFrame) -> DataFrame:
    """Fact keys that grid requests target: var_name, obs_date (day 1), latitude, longitude."""
    return requests.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "var_name", date_from_parts(F.col("year"), F.col("month"), F.lit(1)).alias("obs_date"),
        "latitude", "longitude",
    )


def region_request_keys(requests: DataFrame) -> DataFrame:
    """Fact keys that region requests target: var_name, obs_date (day 1), nuts_id."""
    return requests.where(F.col("nuts_id").isNotNull()).select(
        "var_name", date_from_parts(F.col("year"), F.col("month"), F.lit(1)).alias("obs_date"), "nuts_id"
    )


def grid_value_lookup(requests: DataFrame, facts: DataFrame) -> DataFrame:
    """One answer per grid request: the fact at exact coordinates on day 1.

    Repeated requests are answered separately.  The requested day is forced
    to 1 and names compare exactly (NULL matches nothing).  A bulk left join
    on (variable, date, latitude, longitude) replaces per-request probes.
    Columns: request_id, value, found.
    """
    req = _request_keys(
        requests.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    ).select(
        "request_id",
        F.col("var_name").alias("_v"),
        "_obs_date",
        F.col("latitude").alias("_lat"),
        F.col("longitude").alias("_lon"),
    )
    f = facts.select(
        F.col("var_name").alias("_v"),
        F.col("obs_date").alias("_obs_date"),
        F.col("latitude").alias("_lat"),
        F.col("longitude").alias("_lon"),
        "value",
        F.lit(True).alias("_hit"),
    )
    j = req.join(f, ["_v", "_obs_date", "_lat", "_lon"], "left")
    return j.select("request_id", "value", F.coalesce("_hit", F.lit(False)).alias("found"))


def region_value_lookup(requests: DataFrame, facts: DataFrame, coded_only: bool = True) -> DataFrame:
    """One answer per region request: the fact of that code and variable on day 1.

    Codes and names compare exactly (case and spaces count).  With
    ``coded_only`` requests without a code are skipped; otherwise they are
    answered as not found.  Columns: request_id, value, found.
    """
    if coded_only:
        requests = requests.where(F.col("nuts_id").isNotNull())
    req = _request_keys(requests).select(
        "request_id",
        F.col("var_name").alias("_v"),
        "_obs_date",
        F.col("nuts_id").alias("_code"),
    )
    f = facts.select(
        F.col("var_name").alias("_v"),
        F.col("obs_date").alias("_obs_date"),
        F.col("nuts_id").alias("_code"),
        "value",
        F.lit(True).alias("_hit"),
    )
    j = req.join(f, ["_v", "_obs_date", "_code"], "left")
    return j.select("request_id", "value", F.coalesce("_hit", F.lit(False)).alias("found"))


def request_series(
    requests: DataFrame, facts: DataFrame, var_types: DataFrame, first: dt.date, last: dt.date
) -> DataFrame:
    """Monthly series (day-1 facts) at each grid request's cell and variable.

    Requests whose variable is not registered are skipped; the requested
    date is ignored.  One row per request and month from ``first`` to
    ``last`` (month starts).  Columns: request_id, month, value.
    """
    known = F.broadcast(var_types.select(F.col("name").alias("var_name")))
    req = requests.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).join(
        known, "var_name", "left_semi"
    )
    months = F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH"))
    grid = req.select(
        "request_id", "var_name", "latitude", "longitude", F.explode(months).alias("month")
    )
    f = facts.where(F.dayofmonth("obs_date") == 1).select(
        "var_name", F.col("obs_date").alias("month"), "latitude", "longitude", "value"
    )
    return grid.join(f, ["var_name", "month", "latitude", "longitude"], "left").select(
        "request_id", "month", "value"
    )


def semi_join_facts(facts: DataFrame, points: DataFrame, days: DataFrame) -> DataFrame:
    """Facts whose cell is a selected point and whose day a selected day.

    Semi-joins never multiply facts, whatever the selection holds.
    """
    kept = facts.join(points.select("latitude", "longitude"), ["latitude", "longitude"], "left_semi").join(
        days.select("obs_date"), "obs_date", "left_semi"
    )
    return kept.select(*facts.columns)


def requested_variable(requests: DataFrame) -> DataFrame:
    """Each request's effective variable name (t2m when NULL or empty)."""
    return requests.select("request_id", requested_name().alias("var_name"))
