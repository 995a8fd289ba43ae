"""Turn wide cube rows into the lake's long facts.

A cube row carries one value per variable for one (source file, time, cell).
Facts are keyed by (variable, day, cell) or (variable, day, region).  The
steps, in plan order:

1. ``unpivot`` all variables of a cube in one pass (one scan per cube);
2. drop missing values (NaN and NULL) -- zeros and infinities are values;
3. keep only exact grid cells / known region codes (semi-joins);
4. resolve repeats and late corrections: per key, the row from the greatest
   source file wins, ties broken by the latest time stamp.

Step 4 is an aggregate (``max_by``), so Spark combines rows of a key on each
task before the shuffle: a hot cell with many sub-daily rows is reduced
map-side instead of being sent whole to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.functions.timeparts import normalize_to_day, year_month
from gridlake.sources.tables import nan_to_null

# cube column -> stored variable name, per gridded input
GRID_VARIABLES: dict[str, dict[str, str]] = {
    "climate_cube": {"t2m": "t2m", "tp": "tp"},
    "r0_cube": {"R0": "R0"},
    "population_cube": {"total_population": "total-population"},
}

# cube column -> stored variable name of the regional input
REGION_VARIABLES: dict[str, str] = {"R0": "R0", "t2m_mean": "t2m_mean"}

GRID_KEY = ["var_name", "obs_date", "latitude", "longitude"]
REGION_KEY = ["var_name", "obs_date", "nuts_id"]


def cube_to_long(cube: DataFrame, columns: dict[str, str], ids: list[str]) -> DataFrame:
    """One row per input row and variable: ids..., var_name, value (NaN as NULL).

    All variables are flattened in a single pass with ``unpivot``; missing
    values stay as NULL rows so callers decide whether to drop them.
    """
    wide = cube.select(
        *ids, *[nan_to_null(F.col(c)).alias(name) for c, name in columns.items()]
    )
    return wide.unpivot(ids, list(columns.values()), "var_name", "value")


def present(value: Column | str = "value") -> Column:
    """The value is neither NULL nor NaN (infinities and zero are present)."""
    c = F.col(value) if isinstance(value, str) else value
    return c.isNotNull() & ~F.isnan(c)


def with_day(df: DataFrame) -> DataFrame:
    """Add obs_date (calendar day of ``time``) and ym (year*100+month)."""
    return df.withColumn("obs_date", normalize_to_day(F.col("time"))).withColumn(
        "ym", year_month(F.col("obs_date"))
    )


def grid_candidates(cubes: dict[str, DataFrame]) -> DataFrame:
    """Candidate grid facts of several cubes, missing values already dropped.

    ``cubes`` maps an input name of :data:`GRID_VARIABLES` to its DataFrame.
    Columns: src_file, time, latitude, longitude, var_name, value, obs_date, ym.
    """
    parts = []
    for name, cube in cubes.items():
        long = cube_to_long(cube, GRID_VARIABLES[name], ["src_file", "time", "latitude", "longitude"])
        parts.append(long.where(present("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return with_day(out)


def restrict_to_keys(candidates: DataFrame, keys: DataFrame, columns: list[str]) -> DataFrame:
    """Candidates whose ``columns`` equal those of some row of ``keys``.

    Semi-join reduction for lookups: only candidates of requested keys reach
    the per-key shuffle.  The distinct keys are counted and broadcast below
    the size limit; beyond it the semi-join shuffles instead.
    """
    from gridlake.operators.dimensions import sized_broadcast

    k = keys.select(*columns).dropna().distinct()
    return candidates.join(sized_broadcast(k, k.count()), columns, "left_semi").select(*candidates.columns)


def by_area(facts: DataFrame) -> DataFrame:
    """Bring the rows of a variable, month and ``band`` of 10 degrees of latitude together.

    Grouping by these and further columns, and writing the result partitioned by variable
    and month, then needs no other exchange.
    """
    return facts.withColumn("band", F.floor(F.col("latitude") / 10)).repartition("var_name", "ym", "band")


def latest_per_key(candidates: DataFrame, key: list[str]) -> DataFrame:
    """Per key, the value of the greatest src_file, ties broken by latest time.

    Exact repeated rows carry equal values, so they count once.  Extra
    columns functionally dependent on the key (like ym) should be in ``key``
    or recomputed by the caller.
    """
    winner = F.max_by("value", F.struct("src_file", "time"))
    return candidates.groupBy(*key).agg(winner.alias("value"))


def grid_facts(candidates: DataFrame) -> DataFrame:
    """Stored grid facts from on-grid candidates: one row per variable, day and cell."""
    facts = latest_per_key(candidates, ["var_name", "ym", "obs_date", "latitude", "longitude"])
    return facts.select("var_name", "ym", "obs_date", "latitude", "longitude", "value")


def region_candidates(region_cube: DataFrame) -> DataFrame:
    """Candidate regional facts, missing values dropped, codes as given.

    Columns: src_file, time, nuts_id, var_name, value, obs_date, ym.
    """
    long = cube_to_long(
        region_cube.withColumnRenamed("NUTS_ID", "nuts_id"),
        REGION_VARIABLES,
        ["src_file", "time", "nuts_id"],
    )
    return with_day(long.where(present("value")))


def known_regions(candidates: DataFrame, region_shapes: DataFrame) -> DataFrame:
    """Keep candidates whose code equals a stored region code exactly."""
    codes = region_shapes.select(F.col("NUTS_ID").alias("nuts_id"))
    return candidates.join(codes, "nuts_id", "left_semi")


def region_facts(candidates: DataFrame) -> DataFrame:
    """Stored regional facts: one row per variable, day and region."""
    facts = latest_per_key(candidates, ["var_name", "ym", "obs_date", "nuts_id"])
    return facts.select("var_name", "ym", "obs_date", "nuts_id", "value")
