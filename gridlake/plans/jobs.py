"""Ready-to-run jobs: each takes a SparkSession and the folder of raw inputs.

Every job reads whole input tables (``<data_dir>/<table>.parquet``) and
returns a DataFrame; jobs that maintain a lake write it below a fresh
folder in the session's shared checkpoint folder and return what they
stored.  Parameters that a real caller would pass (a month, a box, a
variable) are the keyword defaults of the underlying plan functions and
are spelled out here.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake import schemas
from gridlake.functions.geo import point_ewkt
from gridlake.functions.timeparts import (stamp, 
    date_from_parts,
    normalize_to_day,
    snap_to_month,
    time_parts,
)
from gridlake.operators import clusters, dimensions as dims, forecast, gaps, quality, regrid, spatial, stats, temporal
from gridlake.operators import facts as fx
from gridlake.operators import filters as flt
from gridlake.plans import publish, queries, reports
from gridlake.plans.deliveries import DeliveryLog
from gridlake.plans.inputs import RawInputs
from gridlake.plans.lake import Lake, project_region_attrs, regions_from_shapes
from gridlake.session import new_run_dir, shared_dir
from gridlake.sources import audit, cubes, netcdf

MAP_BOX = (50.0, 5.0, 45.0, 12.0)  # north, west, south, east
SELECTION_BOX = (48.5, 2.0, 41.0, 9.5)
EXPORT_BOX = (46.0, 0.0, 40.0, 6.0)
SCAN_BOX = (45.0, -10.0, 40.0, 0.0)
SERIES_FIRST = dt.date(2016, 1, 1)
SERIES_LAST = dt.date(2019, 12, 1)


def _month_range(year: int, month: int) -> tuple[dt.datetime, dt.datetime]:
    start = dt.datetime(year, month, 1)
    end = dt.datetime(year + month // 12, month % 12 + 1, 1)
    return start, end


# ---- lake maintenance ---------------------------------------------------------


def new_lake(spark: SparkSession) -> Lake:
    lake = Lake(spark, new_run_dir(spark, "lake"), new=True)
    lake.init_tables()
    return lake


def audit_source_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every declared source file against the lake's files."""
    raw = RawInputs(spark, data_dir)
    return audit.audit_source_files(raw.table("source_manifest"), raw.table("lake_files"))


def load_regions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the lake's regions with the delivered shapes."""
    lake = new_lake(spark)
    lake.load_regions(RawInputs(spark, data_dir).table("region_shapes"))
    return lake.read("regions")


def scan_regions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored region with attributes, geometry and bounding box."""
    return load_regions_job(spark, data_dir)


def load_var_types_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the manifest's variables, first declaration winning."""
    from gridlake.plans.ingest import load_var_types

    lake = new_lake(spark)
    load_var_types(lake, RawInputs(spark, data_dir).table("source_manifest"))
    return lake.read("var_types")


def load_grid_points_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every combination of the climate grid's latitudes and longitudes."""
    lake = new_lake(spark)
    lake.append("grid_points", RawInputs(spark, data_dir).grid_points())
    return lake.read("grid_points")


def load_time_points_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the merged day axis."""
    lake = new_lake(spark)
    lake.append("time_points", RawInputs(spark, data_dir).time_points)
    return lake.read("time_points")


def load_grid_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all gridded variables as partitioned long facts."""
    from gridlake.plans.ingest import load_grid_values

    raw = RawInputs(spark, data_dir)
    lake = new_lake(spark)
    lake.append("var_types", raw.var_types())
    load_grid_values(lake, raw)
    return lake.read("grid_values")


def load_grid_values_monthly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the yearly population cube as monthly facts (latest slice per month)."""
    from gridlake.plans.ingest import monthly_population_facts

    raw = RawInputs(spark, data_dir)
    lake = new_lake(spark)
    lake.append("grid_values", monthly_population_facts(raw))
    return lake.read("grid_values")


def load_declared_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every variable that the lake's NetCDF files are declared to hold."""
    from gridlake.plans.ingest import load_declared_files

    lake = new_lake(spark)
    load_declared_files(lake, RawInputs(spark, data_dir).table("cube_files"))
    return lake.read("grid_values")


def load_region_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the regional cube as long facts for known region codes."""
    from gridlake.plans.ingest import load_region_values

    raw = RawInputs(spark, data_dir)
    lake = new_lake(spark)
    lake.load_regions(raw.table("region_shapes"))
    load_region_values(lake, raw)
    return lake.read("region_values")


def append_checked_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append raw climate facts all or nothing; returns the violations."""
    raw = RawInputs(spark, data_dir)
    lake = new_lake(spark)
    lake.append("grid_points", raw.grid_points())
    lake.append("time_points", raw.time_points)
    lake.append("var_types", raw.var_types().where(F.col("name").isin("t2m", "tp")))
    long = fx.cube_to_long(
        raw.table("climate_cube"), fx.GRID_VARIABLES["climate_cube"], ["src_file", "time", "latitude", "longitude"]
    )
    batch = fx.with_day(long.where(fx.present("value")))
    return lake.append_checked(batch)


def append_region_checked_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a raw regional delivery all or nothing; returns the violations."""
    raw = RawInputs(spark, data_dir)
    lake = new_lake(spark)
    lake.load_regions(raw.table("region_shapes"))
    lake.append("var_types", raw.var_types().where(F.col("name").isin("t2m", "tp", "R0")))
    months = spark.range(36).select(F.add_months(F.lit(dt.date(2016, 1, 1)), F.col("id").cast("int")).alias("obs_date"))
    lake.append("time_points", dims.time_points(months))
    delivered = raw.table("region_cube").withColumnRenamed("NUTS_ID", "nuts_id")
    long = fx.cube_to_long(delivered, fx.REGION_VARIABLES, ["src_file", "time", "nuts_id"])
    return lake.append_region_checked(fx.with_day(long))


def reload_regions_cascade_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload shapes into a filled lake: regional facts go, grid facts stay."""
    from gridlake.plans.ingest import load_region_values

    raw = RawInputs(spark, data_dir)
    lake = new_lake(spark)
    lake.load_regions(raw.table("region_shapes"))
    load_region_values(lake, raw)
    lake.append("grid_values", raw.grid_facts(["t2m", "tp"]))
    lake.load_regions(raw.table("region_shapes"))
    return lake.counts(["region_values", "grid_values"])


def cascade_delete_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete tp and total-population with all their facts."""
    from gridlake.plans.ingest import load_grid_values

    raw = RawInputs(spark, data_dir)
    lake = new_lake(spark)
    lake.append("var_types", raw.var_types())
    load_grid_values(lake, raw)
    lake.cascade_delete(["tp", "total-population"])
    return lake.read("grid_values")


def _store_first_deliveries(lake: Lake, raw: RawInputs, variables: list[str]) -> DataFrame:
    """Store each fact as first delivered; returns the facts that came again."""
    cand = fx.by_area(raw.grid_candidates(variables))
    key = ["var_name", "ym", "obs_date", "latitude", "longitude"]
    # one pass: a key's original delivery is its least file (latest stamp within
    # it), its re-delivery the greatest file (latest stamp within it)
    micros = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', time)")
    per_key = lake.stage(
        cand.groupBy(*key, "band").agg(
            F.min_by("value", F.struct("src_file", (-micros).alias("t"))).alias("original"),
            F.max_by("value", F.struct("src_file", "time")).alias("latest"),
            (F.min("src_file") != F.max("src_file")).alias("redelivered"),
        ).sortWithinPartitions(*key),
        "deliveries",
    )
    lake.append("grid_values", per_key.select(*key, F.col("original").alias("value")), gathered=True)
    return per_key.where("redelivered").select(*key, F.col("latest").alias("value"))


def merge_corrections_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store first deliveries, then upsert the re-delivered values; report changes."""
    lake = new_lake(spark)
    late = _store_first_deliveries(lake, RawInputs(spark, data_dir), ["t2m", "tp", "R0"])
    changes = lake.merge_grid_facts(late)
    return changes.select("var_name", "obs_date", "latitude", "longitude", "old_value", "new_value")


def update_region_means_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store first deliveries with their regional means, then correct both; report touched means."""
    raw = RawInputs(spark, data_dir)
    lake = new_lake(spark)
    lake.load_regions(raw.table("region_shapes"))
    lake.append("grid_points", raw.grid_points())
    lake.index_regions()
    late = _store_first_deliveries(lake, raw, ["t2m", "R0"])
    lake.store_region_means()
    return lake.correct_facts(late)


def withdraw_delivery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take every file of 2018 back out of the stored facts; report what that changes."""
    from gridlake.streaming.ingest import STREAM_GRID_FACTS

    log = DeliveryLog(spark, new_run_dir(spark, "deliveries"), STREAM_GRID_FACTS, fx.GRID_KEY, ["var_name", "ym"])
    log.add(RawInputs(spark, data_dir).grid_candidates(), "load", 0)
    faulty = log.deliveries().where(F.col("src_file").contains("_2018_")).select("src_file").distinct()
    changes = log.withdraw("files-of-2018", faulty)
    return changes.select(*fx.GRID_KEY, "change", "old_value", "new_value")


def ingest_manifest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full rebuild of a lake from the manifest; row count per stored table."""
    from gridlake.plans.ingest import ingest_manifest

    lake = Lake(spark, new_run_dir(spark, "lake"), new=True)
    report = ingest_manifest(lake, RawInputs(spark, data_dir))
    return report.counts


# ---- read queries -----------------------------------------------------------------


def grid_map_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """t2m map of June 2017 inside (50, 5, 45, 12)."""
    raw = RawInputs(spark, data_dir)
    facts = raw.grid_facts(["t2m"], box=MAP_BOX, time_range=_month_range(2017, 6))
    return queries.grid_map(
        facts, raw.month_days(2017, 6), raw.grid_points(), raw.var_types(), 2017, 6, MAP_BOX, "t2m"
    )


def region_map_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """R0 per NUTS2 region in August 2017."""
    raw = RawInputs(spark, data_dir)
    first, end = _month_range(2017, 8)
    in_month = (F.col("time") >= stamp(first)) & (F.col("time") < stamp(end))
    facts = fx.region_facts(fx.known_regions(
        fx.region_candidates(raw.table("region_cube").where(in_month)), raw.table("region_shapes")))
    return queries.region_map(facts, raw.month_days(2017, 8), raw.var_types(), 2017, 8, "R0", "NUTS2")


def grid_value_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every grid request in bulk."""
    raw = RawInputs(spark, data_dir)
    requests = raw.table("value_requests")
    facts = raw.grid_facts_for(queries.grid_request_keys(requests), fx.GRID_KEY)
    return queries.grid_value_lookup(requests, facts)


def region_value_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every region request in bulk."""
    raw = RawInputs(spark, data_dir)
    requests = raw.table("value_requests")
    facts = raw.region_facts_for(queries.region_request_keys(requests), fx.REGION_KEY)
    return queries.region_value_lookup(requests, facts)


def request_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly 2016-2019 series at every grid request's cell."""
    raw = RawInputs(spark, data_dir)
    requests = raw.table("value_requests")
    cells = ["var_name", "latitude", "longitude"]
    facts = raw.grid_facts_for(requests, cells)
    return queries.request_series(requests, facts, raw.var_types(), SERIES_FIRST, SERIES_LAST)


def sort_cells_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """tp cells of 2018-07-01 ordered by latitude then longitude."""
    raw = RawInputs(spark, data_dir)
    facts = raw.grid_facts(["tp"], time_range=(dt.datetime(2018, 7, 1), dt.datetime(2018, 7, 2)))
    return (
        facts.where(F.col("obs_date") == F.lit(dt.date(2018, 7, 1)))
        .select("latitude", "longitude", "value")
        .orderBy("latitude", "longitude")
    )


def semi_join_facts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """tp facts on the selected box's points and on days of 2016-11..2017-02."""
    raw = RawInputs(spark, data_dir)
    points = flt.filter_bbox(raw.grid_points(), SELECTION_BOX)
    days = flt.filter_month_range(raw.time_points, (2016, 11), (2017, 2))
    return queries.semi_join_facts(raw.grid_facts(["tp"]), points, days)


def first_time_in_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest stored day of every requested month."""
    raw = RawInputs(spark, data_dir)
    return queries.first_days_of_requested_months(raw.time_points, raw.table("value_requests"))


def points_in_regions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid points covered by any level-3 region (code length 5)."""
    raw = RawInputs(spark, data_dir)
    regions = raw.table("region_shapes").where(F.length("NUTS_ID") == 5)
    return spatial.points_in_regions(
        raw.grid_points(), regions.select(F.col("NUTS_ID").alias("nuts_id"), "geometry")
    )


def region_grid_membership_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid points of every region, all levels, boundaries included."""
    raw = RawInputs(spark, data_dir)
    regions = raw.table("region_shapes").select(F.col("NUTS_ID").alias("nuts_id"), "geometry")
    return spatial.region_membership(raw.grid_points(), regions)


def _zonal(raw: RawInputs, variables: list[str]) -> DataFrame:
    regions = raw.table("region_shapes").select(F.col("NUTS_ID").alias("nuts_id"), "geometry")
    member = spatial.region_membership(raw.grid_points(), regions)
    facts = stats.month_start_facts(raw.grid_facts(variables))
    return stats.zonal_means(facts, member)


def population_at_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store R0 and monthly population, then count people at risk from the stored tables."""
    from gridlake.plans.ingest import load_grid_values, monthly_population_facts

    raw = RawInputs(spark, data_dir)
    lake = new_lake(spark)
    lake.load_regions(raw.table("region_shapes"))
    lake.append("grid_points", raw.grid_points())
    lake.append("var_types", spark.createDataFrame([(1, "R0", "1", None)], schemas.VAR_TYPES))
    load_grid_values(lake, raw, ["R0"])
    lake.append("grid_values", monthly_population_facts(raw))
    lake.index_regions()
    return reports.population_at_risk(lake)


def map_overviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every gridded variable and month on coarser blocks."""
    return reports.map_overviews(RawInputs(spark, data_dir).grid_facts())


def fill_r0_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate R0 where only climate is known, with a check on held-back cells."""
    raw = RawInputs(spark, data_dir)
    return gaps.estimate_r0(gaps.cell_months(raw.grid_facts(["t2m", "tp", "R0"]), raw.lat_axis, raw.lon_axis))


def forecast_r0_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast R0 for every cell and month of 2020, with a check on 2019."""
    raw = RawInputs(spark, data_dir)
    return forecast.forecast_r0(forecast.cell_records(raw.grid_facts(["R0"]), raw.lat_axis, raw.lon_axis), 2020)


def regrid_declared_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring t2m, tp and R0 from NetCDF files on another grid onto the lake's grid."""
    raw = RawInputs(spark, data_dir)
    wanted = F.filter("declared", lambda entry: entry["name"].isin("t2m", "tp", "R0"))
    files = raw.table("cube_files").select("path", "content", wanted.alias("declared"))
    facts = fx.grid_facts(fx.with_day(netcdf.declared_values(files)))
    return regrid.regrid(facts, raw.lat_axis, raw.lon_axis)


def zonal_region_means_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean t2m and R0 over each region's grid points."""
    return _zonal(RawInputs(spark, data_dir), ["t2m", "R0"])


def region_grid_r0_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered regional R0 against the mean gridded R0 of the region."""
    raw = RawInputs(spark, data_dir)
    grid = _zonal(raw, ["R0"]).select("nuts_id", "ym", F.col("mean_value").alias("grid_mean_r0"), "n_cells")
    region = stats.month_start_facts(raw.region_facts().where(F.col("var_name") == "R0")).select(
        "nuts_id", "ym", F.col("value").alias("region_r0")
    )
    j = region.join(grid, ["nuts_id", "ym"])
    return j.select(
        "nuts_id", "ym", "region_r0", "grid_mean_r0", "n_cells",
        (F.col("region_r0") - F.col("grid_mean_r0")).alias("diff"),
    )


# ---- scans and projections ------------------------------------------------------


def scan_grid_cube_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """2016 t2m rows inside (45, -10, 40, 0) read through reader options."""
    return cubes.scan_grid_cube(
        spark,
        f"{data_dir}/climate_cube.parquet",
        ["t2m"],
        dt.datetime(2016, 1, 1),
        dt.datetime(2016, 12, 31, 23, 59, 59),
        SCAN_BOX,
    )


def scan_region_cube_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regional R0 rows with codes as stored."""
    return cubes.scan_region_cube(spark, f"{data_dir}/region_cube.parquet", ["R0"])


def project_region_attrs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape attributes renamed to the stored columns."""
    return project_region_attrs(RawInputs(spark, data_dir).table("region_shapes"))


def coerce_types_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape fields cast to their stored types."""
    return project_region_attrs(RawInputs(spark, data_dir).table("region_shapes")).select(
        "nuts_id", "levl_code", "cntr_code", "mount_type", "urbn_type", "coast_type"
    )


def filter_month_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored days from November 2016 to February 2017."""
    return flt.filter_month_range(RawInputs(spark, data_dir).time_points, (2016, 11), (2017, 2))


def filter_bbox_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid points inside (48.5, 2.0, 41.0, 9.5)."""
    pts = RawInputs(spark, data_dir).grid_points()
    return flt.filter_bbox(pts, SELECTION_BOX).select("id", "latitude", "longitude")


def filter_variables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered variables named in a list (exact names)."""
    return flt.filter_variables(
        RawInputs(spark, data_dir).var_types(), ["t2m", "R0", "r0", "ndvi", "total-population"]
    )


def filter_region_level_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """NUTS1 codes (length 3) with their declared level."""
    shapes = RawInputs(spark, data_dir).table("region_shapes")
    return flt.filter_region_level(
        shapes.select(F.col("NUTS_ID").alias("nuts_id"), F.col("LEVL_CODE").alias("levl_code")), "NUTS1"
    )


def resolve_variable_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variable id of every request (t2m for empty names)."""
    raw = RawInputs(spark, data_dir)
    return flt.resolve_variable(raw.table("value_requests"), raw.var_types())


def drop_empty_slices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Climate latitudes holding at least one t2m value."""
    cube = RawInputs(spark, data_dir).table("climate_cube")
    return (
        cube.groupBy("latitude")
        .agg(F.count_if(fx.present("t2m")).alias("n"))
        .where(F.col("n") > 0)
        .select("latitude")
    )


def drop_missing_cells_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Climate rows with a present tp."""
    cube = RawInputs(spark, data_dir).table("climate_cube")
    return flt.drop_missing_cells(cube.select("src_file", "time", "latitude", "longitude", "tp"), "tp")


def cube_to_long_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Climate rows flattened to one row per variable (t2m, tp)."""
    cube = RawInputs(spark, data_dir).table("climate_cube")
    return fx.cube_to_long(cube, fx.GRID_VARIABLES["climate_cube"], ["src_file", "time", "latitude", "longitude"])


def long_to_cube_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense t2m/tp/R0 cube of 2019-03-01 over the whole grid."""
    raw = RawInputs(spark, data_dir)
    day = dt.date(2019, 3, 1)
    facts = raw.grid_facts(["t2m", "tp", "R0"], time_range=(dt.datetime(2019, 3, 1), dt.datetime(2019, 3, 2)))
    facts = facts.where(F.col("obs_date") == F.lit(day))
    return publish.long_to_cube(spark, facts, [day], raw.lat_axis, raw.lon_axis, ["t2m", "tp", "R0"])


def month_spine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every month of the population cube's year range."""
    return temporal.month_spine(RawInputs(spark, data_dir).table("population_cube"))


def grid_cross_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All grid cells with axis positions, latitude-major."""
    return RawInputs(spark, data_dir).grid_cells()


def resolve_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """R0 facts keyed by grid, time and variable ids."""
    from gridlake.plans.ingest import resolve_keys

    raw = RawInputs(spark, data_dir)
    keyed, _ = resolve_keys(raw.grid_facts(["R0"]), raw.grid_points(), raw.time_points, raw.var_types())
    return keyed


def yearly_to_monthly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population cells for every month, copied from the latest yearly slice."""
    return temporal.yearly_to_monthly(RawInputs(spark, data_dir).table("population_cube"), "total_population")


def union_time_axes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union of the climate, R0 and (monthly-expanded) population time axes."""
    raw = RawInputs(spark, data_dir)
    return temporal.union_time_axes(
        [(raw.table("climate_cube"), False), (raw.table("r0_cube"), False), (raw.table("population_cube"), True)]
    )


def time_parts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date and time parts of every distinct climate time stamp."""
    return time_parts(RawInputs(spark, data_dir).table("climate_cube").select("time").distinct())


def normalize_to_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar day of every distinct climate time stamp."""
    t = RawInputs(spark, data_dir).table("climate_cube").select("time").distinct()
    return t.select("time", normalize_to_day(F.col("time")).alias("obs_date"))


def date_from_parts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested dates built from their parts."""
    r = RawInputs(spark, data_dir).table("value_requests")
    return r.select("request_id", date_from_parts(F.col("year"), F.col("month"), F.col("day")).alias("obs_date"))


def snap_to_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested months' first days."""
    r = RawInputs(spark, data_dir).table("value_requests")
    return r.select(
        "request_id", snap_to_month(date_from_parts(F.col("year"), F.col("month"), F.lit(1))).alias("month_start")
    )


def point_ewkt_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point text of every grid request."""
    r = RawInputs(spark, data_dir).table("value_requests")
    return r.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "request_id", point_ewkt(F.col("longitude"), F.col("latitude")).alias("ewkt")
    )


def distinct_axes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct latitudes and longitudes of the selected box's points."""
    pts = flt.filter_bbox(RawInputs(spark, data_dir).grid_points(), SELECTION_BOX)
    lat = dims.axis(pts, "latitude", "position").select(
        F.lit("latitude").alias("axis"), "position", F.col("latitude").alias("value")
    )
    lon = dims.axis(pts, "longitude", "position").select(
        F.lit("longitude").alias("axis"), "position", F.col("longitude").alias("value")
    )
    return lat.unionByName(lon)


def grid_axis_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions of the selected points on the selection's own axes."""
    pts = flt.filter_bbox(RawInputs(spark, data_dir).grid_points(), SELECTION_BOX).cache()
    lat = dims.axis(pts, "latitude", "lat_index")
    lon = dims.axis(pts, "longitude", "lon_index")
    return (
        pts.join(F.broadcast(lat), "latitude").join(F.broadcast(lon), "longitude").select("id", "lat_index", "lon_index")
    )


def assign_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the merged days after the climate cube's own days."""
    raw = RawInputs(spark, data_dir)
    existing = dims.time_points(dims.day_axis([raw.table("climate_cube")], None)).select("obs_date", "id")
    return dims.assign_ids_after(existing, raw.time_points.select("obs_date"), "obs_date")


def dedupe_variables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """First declaration of every variable name, all entries included."""
    flat = dims.flatten_variables(RawInputs(spark, data_dir).table("source_manifest"))
    return dims.first_declarations(flat).select("name", "type", "unit", "description", "first_entry_id")


# ---- integrity checks -------------------------------------------------------------


def find_orphans_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unknown region codes and off-grid R0 cells."""
    raw = RawInputs(spark, data_dir)
    return quality.find_orphans(
        raw.table("region_cube"), raw.table("region_shapes"), raw.table("r0_cube"), raw.lat_axis, raw.lon_axis
    )


def find_duplicate_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact keys held by several t2m, tp or R0 candidates."""
    raw = RawInputs(spark, data_dir)
    parts = []
    for name in ["climate_cube", "r0_cube"]:
        long = fx.cube_to_long(raw.table(name), fx.GRID_VARIABLES[name], ["src_file", "time", "latitude", "longitude"])
        parts.append(long.where(fx.present("value")))
    cand = fx.with_day(parts[0].unionByName(parts[1]))
    return quality.find_duplicate_keys(cand, fx.GRID_KEY)


def find_null_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of the manifest's variable fields."""
    return quality.find_null_violations(RawInputs(spark, data_dir).table("source_manifest"))


def region_hierarchy_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level, parent and country problems of the region codes."""
    return quality.region_hierarchy_problems(RawInputs(spark, data_dir).table("region_shapes"))


def validate_load_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every integrity problem in the raw inputs."""
    from gridlake.plans.ingest import validation_counts

    return validation_counts(RawInputs(spark, data_dir))


# ---- reports ------------------------------------------------------------------------


def monthly_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the grid holding values, per variable and month."""
    raw = RawInputs(spark, data_dir)
    return stats.monthly_coverage(raw.grid_facts(), raw.n_grid)


def approx_r0_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of monthly gridded R0."""
    raw = RawInputs(spark, data_dir)
    return stats.approx_quantiles(stats.month_start_facts(raw.grid_facts(["R0"])))


def approx_distinct_cells_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate count of cells with values, per variable."""
    return stats.approx_distinct_cells(RawInputs(spark, data_dir).grid_facts())


def risk_area_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected areas with R0 >= 1, per month."""
    shared_dir(spark)  # the labelling rounds checkpoint into the shared folder
    raw = RawInputs(spark, data_dir)
    facts = stats.month_start_facts(raw.grid_facts(["R0"])).where(F.col("value") >= 1)
    cells = raw.grid_cells()
    q = facts.join(cells, ["latitude", "longitude"]).select(
        "ym", (F.col("cell_index") + 1).alias("grid_id"), "lat_pos", "lon_pos"
    )
    return clusters.connected_areas(q)


def transmission_season_length_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cell and year, how many months R0 reaches 1 (the transmission season)."""
    raw = RawInputs(spark, data_dir)
    return stats.season_length(stats.month_start_facts(raw.grid_facts(["R0"])), 1.0)


def region_season_length_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transmission season length per region (all levels) and year, over its grid points."""
    raw = RawInputs(spark, data_dir)
    season = stats.season_length(stats.month_start_facts(raw.grid_facts(["R0"])), 1.0)
    regions = raw.table("region_shapes").select(F.col("NUTS_ID").alias("nuts_id"), "geometry")
    member = spatial.region_membership(raw.grid_points(), regions)
    return stats.regional_season_length(season, member)


def t2m_monthly_anomalies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly t2m of every cell against its own mean for that calendar month."""
    raw = RawInputs(spark, data_dir)
    return stats.monthly_anomalies(stats.month_start_facts(raw.grid_facts(["t2m"])))


def region_rollup_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered regional R0 of each parent code against the mean of its children."""
    raw = RawInputs(spark, data_dir)
    r0 = stats.month_start_facts(raw.region_facts().where(F.col("var_name") == "R0"))
    return stats.rollup_check(r0)


# ---- publishing ------------------------------------------------------------------------


def export_cube_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense t2m/R0 cube of January-March 2017 in (46, 0, 40, 6), one file per month."""
    raw = RawInputs(spark, data_dir)
    out = new_run_dir(spark, "export")
    facts = raw.grid_facts(["t2m", "R0"], box=EXPORT_BOX, time_range=(dt.datetime(2017, 1, 1), dt.datetime(2017, 4, 1)))
    return publish.export_cube(
        spark, facts, raw.time_points, raw.lat_axis, raw.lon_axis, raw.var_types(),
        (2017, 1), (2017, 3), EXPORT_BOX, ["t2m", "R0"], out,
    )


def export_netcdf_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every gridded variable and month as a NetCDF file; list what the files hold."""
    raw = RawInputs(spark, data_dir)
    out = new_run_dir(spark, "netcdf")
    return publish.export_netcdf(spark, raw.grid_facts(), raw.lat_axis, raw.lon_axis, raw.var_types(), out)


def publish_grid_maps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON grid maps of every variable and month."""
    # a day has facts if it has candidates, so only those of first days are exchanged and resolved
    day = publish.first_day_facts(RawInputs(spark, data_dir).grid_candidates(), ["var_name", "ym"])
    return publish.grid_payloads(fx.grid_facts(day.repartition("var_name", "ym")))


def publish_region_maps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON regional maps of every variable, month and level."""
    return publish.publish_region_maps(RawInputs(spark, data_dir).region_facts())


__all__ = [n for n in dir() if n.endswith("_job")] + ["schemas", "regions_from_shapes"]
