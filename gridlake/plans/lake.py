"""The lake: six Parquet tables below one root folder, and their loads.

Layout (see ``gridlake.schemas``):

* ``grid_values``   -- partitioned by ``var_name`` and ``ym``, so map and
  lookup queries read one variable-month folder;
* ``region_values`` -- partitioned by ``var_name``;
* ``grid_points``, ``time_points``, ``var_types``, ``regions`` -- plain.

Parquet enforces no keys, so every load validates its batch first (duplicate
keys, missing required fields, references) and writes nothing when a check
fails.  Rewrites of existing data go through a staging folder, because a
Spark job may not overwrite the files it is reading.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from gridlake import schemas
from gridlake.functions.geo import geometry_bounds
from gridlake.functions.timeparts import year_month
from gridlake.operators.facts import GRID_KEY, REGION_KEY, by_area
from gridlake.operators.spatial import region_membership
from gridlake.operators.stats import month_start_facts, zonal_means


#: Keys of a batch that one task counts, about.
KEYS_PER_TASK = 500_000


class LoadRejected(ValueError):
    """A batch failed validation; nothing was written."""

    def __init__(self, message: str, violations: DataFrame | None = None):
        super().__init__(message)
        self.violations = violations


REGION_ATTRIBUTES = [
    ("NUTS_ID", "nuts_id", "string"),
    ("LEVL_CODE", "levl_code", "int"),
    ("CNTR_CODE", "cntr_code", "string"),
    ("NAME_LATN", "name_latn", "string"),
    ("NUTS_NAME", "nuts_name", "string"),
    ("MOUNT_TYPE", "mount_type", "double"),
    ("URBN_TYPE", "urbn_type", "double"),
    ("COAST_TYPE", "coast_type", "double"),
]


def project_region_attrs(shapes: DataFrame) -> DataFrame:
    """The eight upper-case shape attributes as the stored lower-case columns."""
    return shapes.select(*[F.col(src).cast(t).alias(dst) for src, dst, t in REGION_ATTRIBUTES])


def regions_from_shapes(shapes: DataFrame) -> DataFrame:
    """Stored regions: renamed attributes, geometry as given, bounding box."""
    b = geometry_bounds(F.col("geometry"))
    return shapes.select(
        *[F.col(src).cast(t).alias(dst) for src, dst, t in REGION_ATTRIBUTES],
        "geometry",
        b["xmin"].alias("xmin"),
        b["ymin"].alias("ymin"),
        b["xmax"].alias("xmax"),
        b["ymax"].alias("ymax"),
    )


def region_violations(regions: DataFrame) -> DataFrame:
    """Problems that block a region load: NULL code or geometry, repeated code.

    Columns: nuts_id, problem.
    """
    nulls = regions.where(F.col("nuts_id").isNull() | F.col("geometry").isNull()).select(
        "nuts_id", F.lit("null_field").alias("problem")
    )
    dups = (
        regions.where(F.col("nuts_id").isNotNull())
        .groupBy("nuts_id")
        .count()
        .where("count > 1")
        .select("nuts_id", F.lit("duplicate").alias("problem"))
    )
    return nulls.unionByName(dups)


def fact_violations(
    batch: DataFrame, grid_points: DataFrame, time_points: DataFrame, var_types: DataFrame, stored: DataFrame
) -> DataFrame:
    """Why a batch of grid facts may not be appended.

    * ``duplicate``: a key (var_name, obs_date, latitude, longitude) held by
      two or more batch rows;
    * ``stored_duplicate``: a batch key already stored (only the stored
      partitions the batch touches are read);
    * ``orphan_point``: a distinct cell that is no grid point;
    * ``orphan_time``: a distinct day that is not stored;
    * ``orphan_variable``: a distinct variable that is not registered;
    * ``missing_value``: a batch key with a value that is NULL or NaN.

    ``n`` counts the batch rows involved.  Columns as ``schemas.VIOLATIONS``.
    """
    # one row per (variable, month) of the batch: bounded by the calendar
    touched = batch.select("var_name", "ym").distinct()
    existing = stored.join(F.broadcast(touched), ["var_name", "ym"], "left_semi").select(*GRID_KEY).dropna()
    missing = F.col("value").isNull() | F.isnan("value")
    both = batch.select(*GRID_KEY, missing.alias("missing"), F.lit(False).alias("stored")).unionByName(
        existing.select(*GRID_KEY, F.lit(False).alias("missing"), F.lit(True).alias("stored"))
    )
    # keys are counted in tasks of bounded size, however large the files of the batch are
    tasks = 1 + (batch.count() + existing.count()) // KEYS_PER_TASK
    keys = both.repartition(tasks, *GRID_KEY).groupBy(*GRID_KEY).agg(
        F.count_if(~F.col("stored")).alias("rows"), F.count_if("missing").alias("missing"), F.bool_or("stored").alias("stored")
    )
    problems = {
        "duplicate": F.when(F.col("rows") > 1, F.col("rows")),
        "stored_duplicate": F.when(F.col("stored") & (F.col("rows") > 0), F.col("rows")),
        "missing_value": F.when(F.col("missing") > 0, F.col("missing")),
    }
    told = F.array(*(F.struct(F.lit(kind).alias("kind"), n.alias("n")) for kind, n in problems.items()))
    by_key = keys.select(*GRID_KEY, F.inline(F.filter(told, lambda problem: problem["n"].isNotNull())))
    cells = batch.groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias("n"))
    orphan_cells = cells.join(
        grid_points.select("latitude", "longitude"), ["latitude", "longitude"], "left_anti"
    ).select(
        F.lit("orphan_point").alias("kind"),
        F.lit(None).cast("string").alias("var_name"),
        F.lit(None).cast("date").alias("obs_date"),
        "latitude",
        "longitude",
        "n",
    )
    days = batch.groupBy("obs_date").agg(F.count(F.lit(1)).alias("n"))
    orphan_days = days.join(
        F.broadcast(time_points.select("obs_date")), "obs_date", "left_anti"
    ).select(
        F.lit("orphan_time").alias("kind"),
        F.lit(None).cast("string").alias("var_name"),
        "obs_date",
        F.lit(None).cast("double").alias("latitude"),
        F.lit(None).cast("double").alias("longitude"),
        "n",
    )
    names = batch.groupBy("var_name").agg(F.count(F.lit(1)).alias("n"))
    unknown = names.join(F.broadcast(var_types.select(F.col("name").alias("var_name"))), "var_name", "left_anti")
    orphan_names = unknown.withColumn("kind", F.lit("orphan_variable"))
    out = by_key.select("kind", *GRID_KEY, "n").unionByName(orphan_cells).unionByName(orphan_days)
    return out.unionByName(orphan_names, allowMissingColumns=True)


def region_fact_violations(
    batch: DataFrame, regions: DataFrame, time_points: DataFrame, var_types: DataFrame, stored: DataFrame
) -> DataFrame:
    """Why a batch of regional facts may not be appended.

    * ``missing_value``: facts of a key without a value (NULL or NaN);
    * ``duplicate``: a key held by two or more batch rows;
    * ``stored_duplicate``: a batch key that is stored already;
    * ``orphan_variable``, ``orphan_time``, ``orphan_region``: not in the lake.

    ``n`` counts the batch rows involved.  Columns as ``schemas.REGION_VIOLATIONS``.
    """
    missing = F.col("value").isNull() | F.isnan("value")
    keys = batch.groupBy(*REGION_KEY).agg(F.count("*").alias("rows"), F.count_if(missing).alias("missing"))

    def told(df: DataFrame, kind: str, n: str) -> DataFrame:
        present = [F.col(c) if c in df.columns else F.lit(None).cast(t).alias(c) for c, t in batch.select(*REGION_KEY).dtypes]
        return df.select(F.lit(kind).alias("kind"), *present, F.col(n).alias("n"))

    found = told(keys.where("missing > 0"), "missing_value", "missing")
    found = found.unionByName(told(keys.where("rows > 1"), "duplicate", "rows"))
    clash = keys.join(stored.select(*REGION_KEY), REGION_KEY, "left_semi")
    found = found.unionByName(told(clash, "stored_duplicate", "rows"))
    references = {
        "orphan_variable": var_types.select(F.col("name").alias("var_name")),
        "orphan_time": time_points.select("obs_date"),
        "orphan_region": regions.select("nuts_id"),
    }
    for kind, known in references.items():
        (column,) = known.columns
        used = keys.groupBy(column).agg(F.sum("rows").alias("rows"))
        found = found.unionByName(told(used.join(known, column, "left_anti"), kind, "rows"))
    return found


class Lake:
    """The six stored tables below ``root``."""

    def __init__(self, spark: SparkSession, root: str, new: bool = False):
        """Open the lake below ``root``.

        ``new`` declares ``root`` a folder no one has written to (a fresh
        run folder): the lake then knows its tables exist only once it has
        written them, and never probes the file system for missing ones.
        """
        self.spark = spark
        self.root = root.rstrip("/")
        self.new = new
        self._written: set[str] = set()

    # ---- paths and reads -------------------------------------------------

    def path(self, table: str) -> str:
        if table not in schemas.STORED:
            raise ValueError(f"unknown table {table!r}")
        return f"{self.root}/{table}"

    def read(self, table: str) -> DataFrame:
        """Read a stored table with its declared schema and column order.

        Filters on partition columns prune folders; the select only restores
        the declared order (partition columns come last in a file scan).
        A table that was never written reads as empty.
        """
        schema = schemas.STORED[table]
        if self.new and table not in self._written:
            return self.spark.createDataFrame([], schema)
        try:
            df = self.spark.read.schema(schema).parquet(self.path(table))
        except AnalysisException as e:
            if "PATH_NOT_FOUND" not in str(e):
                raise
            df = self.spark.createDataFrame([], schema)
        return df.select(*[f.name for f in schema])

    def exists(self, table: str) -> bool:
        """Whether ``table`` has been written (an empty write counts)."""
        if self.new:
            return table in self._written
        try:
            self.spark.read.schema(schemas.STORED[table]).parquet(self.path(table))
            return True
        except AnalysisException as e:
            if "PATH_NOT_FOUND" not in str(e):
                raise
            return False

    def counts(self, tables: list[str] | None = None) -> DataFrame:
        """Row count of each stored table.  Columns: table_name, row_count."""
        out = None
        for t in tables or list(schemas.STORED):
            c = self.read(t).select(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
            out = c if out is None else out.unionByName(c)
        return out

    # ---- writes ------------------------------------------------------------

    def _writer(self, table: str, df: DataFrame, gathered: bool = False):
        """Writer of ``table`` with its physical layout.

        Partitioned tables are rebalanced on their partition columns before
        the write: adaptive execution then splits large partitions and
        merges small ones into files of the advisory size, instead of every
        task writing a small file into every partition it holds.  Rows are
        sorted by partition columns and then the table's sort columns, so
        row groups cover narrow coordinate or date ranges.  ``gathered`` rows lie
        together by partition already and stay in their tasks.
        """
        cols = [f.name for f in schemas.STORED[table]]
        df = df.select(*cols)
        parts = schemas.PARTITION_COLUMNS.get(table)
        if not parts:
            return df.write
        df = df if gathered else df.hint("rebalance", *parts)
        df = df.sortWithinPartitions(*parts, *schemas.SORT_COLUMNS.get(table, []))
        return df.write.partitionBy(*parts)

    def _write(self, table: str, df: DataFrame, mode: str, gathered: bool = False) -> None:
        # an overwrite replaces the whole table, also if the session's default is dynamic
        writer = self._writer(table, df, gathered).mode(mode).option("partitionOverwriteMode", "static")
        writer.parquet(self.path(table))
        self._written.add(table)

    def init_tables(self, replace: bool = False) -> None:
        """Make the six tables usable; with ``replace``, empty the existing ones.

        A table never written reads as empty, so a new lake needs no writes;
        replacing overwrites each existing table with no rows.
        """
        for t, schema in schemas.STORED.items():
            if replace and self.exists(t):
                self._write(t, self.spark.createDataFrame([], schema), "overwrite")

    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite a whole table with ``df`` (which must not read the same table)."""
        self._write(table, df, "overwrite")

    def append(self, table: str, df: DataFrame, gathered: bool = False) -> None:
        """Add rows; ``gathered`` ones lie together by partition (see ``facts.by_area``)."""
        self._write(table, df, "append", gathered)

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` to a fresh staging folder and read it back.

        Cuts the lineage and detaches a rewrite from the files it reads.
        """
        path = f"{self.root}/_staging/{name}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def overwrite_partitions(self, table: str, df: DataFrame, gathered: bool = False) -> None:
        """Replace exactly the partitions present in ``df`` (dynamic overwrite)."""
        self._writer(table, df, gathered).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.path(table))
        self._written.add(table)

    def drop_partitions(self, table: str, column: str, values: list[str]) -> None:
        """Remove every partition whose ``column`` equals one of ``values``.

        Spark's static-partition ``INSERT OVERWRITE`` with no rows removes the
        matching partition folders; a temporary external table over the path
        gives the statement a target.  Its data stays with the path when the
        table entry is dropped.
        """
        if not self.exists(table):
            return  # nothing stored, nothing to drop
        parts = schemas.PARTITION_COLUMNS[table]
        schema = schemas.STORED[table]
        data_cols = [f for f in schema if f.name not in parts]
        part_fields = [schema[p] for p in parts]
        name = f"gridlake_{table}_{uuid.uuid4().hex[:8]}"
        ddl_cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data_cols + part_fields)
        self.spark.sql(
            f"CREATE TABLE {name} ({ddl_cols}) USING parquet "
            f"PARTITIONED BY ({', '.join(parts)}) LOCATION '{self.path(table)}'"
        )
        try:
            dynamic = [p for p in parts if p != column]
            select_cols = [f.name for f in data_cols] + dynamic
            empty_values = ", ".join(
                f"CAST(NULL AS {schema[c].dataType.simpleString()})" for c in select_cols
            )
            prev = self.spark.conf.get("spark.sql.sources.partitionOverwriteMode")
            self.spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
            try:
                for v in values:
                    quoted = v.replace("\\", "\\\\").replace("'", "\\'")
                    spec = ", ".join([f"{column} = '{quoted}'"] + dynamic)
                    self.spark.sql(
                        f"INSERT OVERWRITE TABLE {name} PARTITION ({spec}) "
                        f"SELECT * FROM VALUES ({empty_values}) AS t({', '.join(select_cols)}) WHERE false"
                    )
            finally:
                self.spark.conf.set("spark.sql.sources.partitionOverwriteMode", prev)
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    # ---- loads ---------------------------------------------------------------

    def load_regions(self, shapes: DataFrame) -> DataFrame:
        """Replace all regions; the cascade empties the regional facts.

        The new regions are validated first; a failing batch changes nothing.
        Returns the staged regions that were written.
        """
        regions = self.stage(regions_from_shapes(shapes), "regions")
        bad = region_violations(regions)
        if bad.limit(1).count() > 0:
            raise LoadRejected("region batch has NULL or repeated codes", bad)
        self.replace("region_values", self.spark.createDataFrame([], schemas.REGION_VALUES))
        self.replace("regions", regions)
        return regions

    def append_checked(self, batch: DataFrame) -> DataFrame:
        """Append grid facts all or nothing; returns the blocking violations.

        An empty batch is a no-op.  When any violation exists nothing is
        written and the violations are returned for inspection.  Facts are stored
        under the month of their own day, whatever ``ym`` the batch tells.
        """
        dated = batch.withColumn("ym", year_month(F.col("obs_date")))
        batch = self.stage(dated.select(*[f.name for f in schemas.GRID_VALUES]), "append")
        if batch.limit(1).count() == 0:
            return self.spark.createDataFrame([], schemas.VIOLATIONS)
        violations = self.stage(
            fact_violations(batch, *(self.read(t) for t in ("grid_points", "time_points", "var_types", "grid_values"))),
            "violations",
        )
        if violations.limit(1).count() == 0:
            self.append("grid_values", batch)
        return violations

    def append_region_checked(self, batch: DataFrame) -> DataFrame:
        """Append regional facts all or nothing; returns the blocking violations."""
        dated = batch.withColumn("ym", year_month(F.col("obs_date")))
        batch = self.stage(dated.select(*[f.name for f in schemas.REGION_VALUES]), "append")
        tables = [self.read(t) for t in ("regions", "time_points", "var_types", "region_values")]
        violations = self.stage(region_fact_violations(batch, *tables), "violations")
        if violations.isEmpty() and not batch.isEmpty():
            self.append("region_values", batch)
        return violations

    def index_regions(self) -> None:
        """Store which grid points each region covers, so that reports needn't search again.

        To be called after regions or grid points have changed.
        """
        cells = region_membership(self.read("grid_points"), self.read("regions"))
        cells.sortWithinPartitions("latitude", "longitude").write.mode("overwrite").parquet(f"{self.root}/_index/region_cells")

    def region_cells(self) -> DataFrame:
        """The grid points that each region covers: nuts_id, grid_id, latitude, longitude."""
        return self.spark.read.schema(schemas.REGION_CELLS).parquet(f"{self.root}/_index/region_cells")

    def region_means(self) -> DataFrame:
        """The stored means over each region's grid points, by variable and month."""
        return self.spark.read.schema(schemas.REGION_MEANS).parquet(f"{self.root}/_index/region_means")

    def store_region_means(self, touched: DataFrame | None = None) -> None:
        """Work out the regional means of the stored facts, from the first day of each month.

        ``touched`` (var_name, ym) limits this to some months; the others stay as they are.
        Without it all means are replaced, as is needed after facts were deleted or regions
        indexed anew.
        """
        facts = month_start_facts(self.read("grid_values"))
        if touched is not None:
            facts = facts.join(F.broadcast(touched), ["var_name", "ym"], "left_semi")
        means = zonal_means(facts, self.region_cells()).hint("rebalance", "var_name", "ym")
        how = "static" if touched is None else "dynamic"
        writer = means.write.mode("overwrite").option("partitionOverwriteMode", how)
        writer.partitionBy("var_name", "ym").parquet(f"{self.root}/_index/region_means")

    def correct_facts(self, incoming: DataFrame) -> DataFrame:
        """Upsert grid facts and carry them into the stored regional means.

        Means of every variable and month in ``incoming`` are worked out again from the stored
        facts.  They don't depend on the order of corrections, and a call repeated after a stop
        mends them even if the facts had been stored already.

        Returns the means with at least one changed fact: nuts_id, var_name, ym, n_changed,
        n_cells, old_mean, new_mean.
        """
        incoming = self.stage(incoming.select(*[f.name for f in schemas.GRID_VALUES]), "corrections")
        changes = month_start_facts(self._merge_staged(incoming)).withColumn("ym", year_month(F.col("obs_date")))
        key = ["nuts_id", "var_name", "ym"]
        hit = changes.join(self.region_cells(), ["latitude", "longitude"]).groupBy(*key).agg(F.count("*").alias("n_changed"))
        before = self.region_means().select(*key, F.col("mean_value").alias("old_mean"))
        hit = self.stage(hit.join(before, key, "left"), "touched_means")
        self.store_region_means(incoming.select("var_name", "ym").distinct())
        after = self.region_means().withColumnRenamed("mean_value", "new_mean")
        return hit.join(after, key).select(*key, "n_changed", "n_cells", "old_mean", "new_mean")

    def cascade_delete(self, var_names: list[str]) -> None:
        """Remove variables and every fact that references them.

        var_types is rewritten without them; the facts lose exactly the
        partitions of those variables (facts are partitioned by var_name),
        so no other partition is touched.
        """
        keep = self.stage(self.read("var_types").where(~F.col("name").isin(var_names)), "var_types")
        self.replace("var_types", keep)
        self.drop_partitions("grid_values", "var_name", var_names)
        self.drop_partitions("region_values", "var_name", var_names)

    def merge_grid_facts(self, incoming: DataFrame) -> DataFrame:
        """Upsert facts by key, rewriting only the touched var_name/ym partitions.

        ``incoming`` has the stored fact columns; its rows replace stored rows
        with the same key.  Returns the rows whose value changed, with
        old_value and new_value.
        """
        return self._merge_staged(self.stage(incoming.select(*[f.name for f in schemas.GRID_VALUES]), "incoming"))

    def _merge_staged(self, incoming: DataFrame) -> DataFrame:
        """:meth:`merge_grid_facts` for rows that are detached from the stored facts.

        Stored and incoming rows are exchanged once, to meet by key.  They are staged in the
        layout of the stored partitions, which the rewrite and the changes are read from.
        """
        touched = incoming.select("var_name", "ym").distinct()
        stored = self.read("grid_values").join(F.broadcast(touched), ["var_name", "ym"], "left_semi")
        row = F.struct("ym", "value")
        both = stored.select(*GRID_KEY, "ym", row.alias("old"), F.lit(None).alias("new")).unionByName(
            incoming.select(*GRID_KEY, "ym", F.lit(None).alias("old"), row.alias("new"))
        )
        # the month of the day, not ym, so that rows of a key meet whatever ym they tell
        near = by_area(both.withColumn("ym", year_month(F.col("obs_date"))))
        met = near.groupBy(*GRID_KEY, "ym", "band").agg(F.collect_list("old").alias("old"), F.collect_list("new").alias("new"))
        met = self.stage(met.sortWithinPartitions("var_name", "ym", *GRID_KEY[1:]).drop("ym", "band"), "merged")
        # a key with a missing part equals no other
        same = F.expr(" and ".join(f"{c} is not null" for c in GRID_KEY)) & (F.size("new") > 0)
        rows = F.when(same, F.col("new")).otherwise(F.concat("old", "new"))
        self.overwrite_partitions("grid_values", met.select(*GRID_KEY, F.inline(rows)), gathered=True)
        pairs = met.where(same).select(*GRID_KEY, F.explode("old.value").alias("old_value"), "new")
        pairs = pairs.select(*GRID_KEY, "old_value", F.explode("new.value").alias("new_value"))
        return pairs.where(~F.col("old_value").eqNullSafe(F.col("new_value")))
