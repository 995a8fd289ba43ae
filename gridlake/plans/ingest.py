"""Loads of the lake's tables from raw inputs, and the full manifest rebuild.

The rebuild is one batch job driven by the manifest:

audit sources -> validate every input -> replace the six tables ->
load regions, variables, grid, days, grid facts and regional facts.

Nothing is written before validation passes, and every table is replaced
wholesale, so re-running after a failure simply redoes the rebuild.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from gridlake import schemas
from gridlake.operators import dimensions as dims
from gridlake.operators import facts as fx
from gridlake.operators.filters import UnknownVariable
from gridlake.operators.quality import unknown_region_codes
from gridlake.operators.temporal import yearly_to_monthly
from gridlake.plans.inputs import RawInputs
from gridlake.plans.lake import Lake, LoadRejected, region_violations, regions_from_shapes
from gridlake.sources import netcdf
from gridlake.sources.audit import audit_source_files


@dataclass
class LoadReport:
    """What a load wrote and what it set aside."""

    counts: DataFrame | None = None
    dropped: dict[str, int] = field(default_factory=dict)
    audit: DataFrame | None = None
    conflicts_path: str | None = None


def load_var_types(lake: Lake, manifest: DataFrame) -> DataFrame:
    """Register the manifest's variables (shape definitions excluded).

    A variable whose unit is NULL rejects the whole batch.
    """
    vt = dims.loadable_variables(manifest).cache()
    bad = vt.where(F.col("unit").isNull() | F.col("name").isNull())
    if bad.limit(1).count() > 0:
        raise LoadRejected("variables without a name or unit", bad)
    lake.append("var_types", vt)
    return vt


def load_grid_values(lake: Lake, raw: RawInputs, variables: list[str] | None = None) -> LoadReport:
    """Load gridded facts: drop missing and off-grid cells, latest source wins.

    Every loaded variable must be registered in var_types.  One pass over
    the cubes flags each value (present, on the grid); an ``Observation``
    counts the dropped ones while the load runs, so reporting them costs no
    second scan.  Keys whose candidates disagree are written to
    ``_quarantine/grid_value_conflicts`` (the latest source still wins in
    the facts).  Facts are appended partitioned by var_name and ym.
    """
    wanted = sorted(
        v for cols in raw.cubes_for(variables).values() for v in cols.values()
    )
    registered = {r["name"] for r in lake.read("var_types").select("name").collect()}
    unknown = [v for v in wanted if v not in registered]
    if unknown:
        raise UnknownVariable(f"variables {unknown} are not registered")
    flagged = dims.grid_flags(raw.grid_rows(variables), raw.lat_axis, raw.lon_axis)
    ok = fx.present("value")
    drops = Observation("grid_load_drops")
    flagged = flagged.observe(
        drops,
        F.count_if(~ok).alias("missing"),
        F.count_if(ok & ~F.col("on_grid")).alias("off_grid"),
    )
    cand = fx.with_day(flagged.where(ok & F.col("on_grid")))
    key = ["var_name", "ym", "obs_date", "latitude", "longitude"]
    agg = cand.groupBy(*key).agg(
        F.max_by("value", F.struct("src_file", "time")).alias("value"),
        F.min("value").alias("_vmin"),
        F.max("value").alias("_vmax"),
        F.count(F.lit(1)).alias("n_rows"),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        conflicts_path = f"{lake.root}/_quarantine/grid_value_conflicts"
        agg.where(F.col("_vmin") != F.col("_vmax")).select(
            *key, "n_rows", F.col("_vmin").alias("min_value"), F.col("_vmax").alias("max_value"), "value"
        ).write.mode("overwrite").parquet(conflicts_path)
        lake.append("grid_values", agg)
    finally:
        agg.unpersist()
    counts = drops.get
    return LoadReport(
        dropped={"missing": counts.get("missing", 0), "off_grid": counts.get("off_grid", 0)},
        conflicts_path=conflicts_path,
    )


def load_declared_files(lake: Lake, files: DataFrame) -> DataFrame:
    """Load the variables that NetCDF files are declared to hold, whatever their names.

    New variables are registered with the unit and description of their first declaration
    by path.  Values of the greatest path win, then those of the latest time.  Files that
    can't be read give no facts; ``_quarantine/unreadable_files`` has them with a reason, and
    ``_quarantine/absent_variables`` the declared variables that a file lacks.

    Returns the quarantined files: path, reason.
    """
    files = files.select("path", "content", "declared")
    plans = lake.stage(netcdf.planned(files).select("path", "declared", "plan.problem", "plan.variables"), "plans")
    declared = plans.select("path", F.posexplode("declared").alias("pos", "v")).where("v.name is not null")
    first = declared.groupBy(F.col("v.name").alias("name")).agg(F.min_by("v", F.struct("path", "pos")).alias("v"))
    known = lake.read("var_types")
    numbered = dims.assign_ids_after(known.select("name", "id"), first, "name")
    new = numbered.join(first, "name").join(known.select("name"), "name", "left_anti")
    lake.append("var_types", lake.stage(new.select("id", "name", "v.unit", "v.description"), "var_types"))

    unreadable = plans.where("problem is not null").select("path", F.col("problem").alias("reason"))
    absent = plans.select("path", F.explode("variables").alias("v")).where("not v.found").select("path", "v.name")
    for name, rows in (("unreadable_files", unreadable), ("absent_variables", absent)):
        rows.write.mode("append").parquet(f"{lake.root}/_quarantine/{name}")
    lake.append("grid_values", fx.grid_facts(fx.with_day(netcdf.declared_values(files))))
    return unreadable


def monthly_population_facts(raw: RawInputs) -> DataFrame:
    """Yearly population expanded to monthly facts on grid cells.

    Each month copies the latest yearly slice not after it; missing cells
    stay missing and are dropped.
    """
    monthly = yearly_to_monthly(raw.table("population_cube"), "total_population")
    on = dims.on_grid(monthly.where(F.col("value").isNotNull()), raw.lat_axis, raw.lon_axis)
    return on.select(
        F.lit("total-population").alias("var_name"),
        (F.year("month") * 100 + F.month("month")).cast("int").alias("ym"),
        F.col("month").alias("obs_date"),
        "latitude",
        "longitude",
        "value",
    )


def load_region_values(lake: Lake, raw: RawInputs) -> LoadReport:
    """Load regional facts of codes present in region_shapes (exact match).

    Rows with unknown codes are written to ``_quarantine/unknown_region_codes``.
    """
    quarantine = f"{lake.root}/_quarantine/unknown_region_codes"
    unknown_region_codes(raw.table("region_cube"), raw.table("region_shapes")).write.mode(
        "overwrite"
    ).parquet(quarantine)
    lake.append("region_values", raw.region_facts())
    return LoadReport(conflicts_path=quarantine)


def resolve_keys(
    facts: DataFrame,
    grid_points: DataFrame,
    time_points: DataFrame,
    var_types: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Facts keyed by grid, time and variable ids; unmatched facts counted.

    Days and variables are small and broadcast; grid points may be large
    and join by shuffle on the exact coordinates.  Returns (keyed facts with
    grid_id, time_id, var_id, value; one-row frame with the unmatched count).
    """
    g = grid_points.select(F.col("id").alias("grid_id"), "latitude", "longitude")
    t = F.broadcast(time_points.select(F.col("id").alias("time_id"), "obs_date"))
    v = F.broadcast(var_types.select(F.col("id").alias("var_id"), F.col("name").alias("var_name")))
    j = facts.join(g, ["latitude", "longitude"], "left").join(t, "obs_date", "left").join(v, "var_name", "left")
    matched = F.col("grid_id").isNotNull() & F.col("time_id").isNotNull() & F.col("var_id").isNotNull()
    keyed = j.where(matched).select("grid_id", "time_id", "var_id", "value")
    unmatched = j.agg(F.count_if(~matched).alias("unmatched"))
    return keyed, unmatched


def validation_counts(raw: RawInputs) -> DataFrame:
    """Counts of every integrity problem in the raw inputs, one row per check.

    Checks: missing_value, off_grid_cell, duplicate_key, conflicting_key,
    unknown_region, null_unit.  Checks that find nothing report 0.
    """
    parts = []
    for name, cols in raw.cubes_for(None).items():
        long = fx.cube_to_long(raw.table(name), cols, ["time", "latitude", "longitude"])
        parts.append(long)
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    long = long.withColumn("obs_date", F.to_date("time"))
    flagged = dims.grid_flags(long, raw.lat_axis, raw.lon_axis)
    ok = fx.present("value")
    on_grid = F.col("on_grid")
    cell_counts = flagged.agg(
        F.count_if(~ok).alias("missing_value"), F.count_if(ok & ~on_grid).alias("off_grid_cell")
    )
    keys = (
        long.where(ok)
        .groupBy(*fx.GRID_KEY)
        .agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi"))
        .where(F.col("n") >= 2)
        .agg(
            F.count(F.lit(1)).alias("duplicate_key"),
            F.count_if(F.col("lo") != F.col("hi")).alias("conflicting_key"),
        )
    )
    unknown = unknown_region_codes(raw.table("region_cube"), raw.table("region_shapes")).agg(
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("unknown_region")
    )
    units = dims.flatten_variables(raw.table("source_manifest")).agg(
        F.count_if(F.col("unit").isNull()).alias("null_unit")
    )
    out = None
    for counted in (cell_counts, keys, unknown, units):  # each is worked out once for all its checks
        f = counted.select(*(F.col(c).cast("long") for c in counted.columns)).unpivot([], counted.columns, "check", "n")
        out = f if out is None else out.unionByName(f)
    return out


def ingest_manifest(lake: Lake, raw: RawInputs) -> LoadReport:
    """Rebuild the whole lake from the raw inputs the manifest declares.

    Every check runs before the first write, so a rejected rebuild leaves
    the lake as it was: variables need a name and a unit, every gridded
    variable must be declared, region codes must be present and unique with
    a geometry.  Keys of the facts are unique by construction (one winner
    per key) and references hold by construction (facts are restricted to
    grid cells and known codes; days come from the same cubes).  Then: audit
    every declared file; replace all six tables; load regions, variables,
    grid points, days, grid facts and regional facts.  Re-running after a
    failure redoes the rebuild from scratch.  Returns the table counts, drop
    counts, the conflicting keys' location and the audit.
    """
    spark = raw.spark
    manifest = raw.table("source_manifest")

    vt = dims.loadable_variables(manifest).cache()
    if vt.where(F.col("unit").isNull() | F.col("name").isNull()).limit(1).count() > 0:
        raise LoadRejected("variables without a name or unit")
    declared = {r["name"] for r in vt.select("name").collect()}
    undeclared = sorted(
        v for cols in raw.cubes_for(None).values() for v in cols.values() if v not in declared
    )
    if undeclared:
        raise UnknownVariable(f"variables {undeclared} are not declared in the manifest")
    shapes = raw.table("region_shapes")
    bad_regions = region_violations(regions_from_shapes(shapes))
    if bad_regions.limit(1).count() > 0:
        raise LoadRejected("region shapes have NULL or repeated codes", bad_regions)

    audit = audit_source_files(manifest, raw.table("lake_files"))
    audit_path = f"{lake.root}/_reports/audit"
    audit.write.mode("overwrite").parquet(audit_path)
    audit = spark.read.parquet(audit_path)

    lake.init_tables(replace=True)
    lake.load_regions(shapes)
    lake.append("var_types", vt)
    lake.append("grid_points", raw.grid_points())
    lake.append("time_points", raw.time_points)
    report = load_grid_values(lake, raw)
    load_region_values(lake, raw)
    report.audit = audit
    report.counts = lake.counts(list(schemas.STORED))
    return report
