"""Raw inputs of one delivery and the dimensions and facts derived from them."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.functions.timeparts import stamp
from gridlake.operators import dimensions as dims
from gridlake.operators import facts as fx
from gridlake.operators.filters import Box, box_predicate
from gridlake.sources.tables import read_input


class RawInputs:
    """Lazily derived views over the raw input tables of a folder.

    Dimensions follow one rule each: the grid is every combination of the
    climate cube's latitudes and longitudes; days are the distinct days of
    the monthly cubes plus every month of the yearly population range;
    variables are the manifest's declarations (shape definitions excluded).
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_input(self.spark, self.data_dir, name)

    @cached_property
    def axes(self) -> tuple[DataFrame, DataFrame]:
        lat, lon = dims.grid_axes(self.table("climate_cube"))
        return lat.cache(), lon.cache()

    @property
    def lat_axis(self) -> DataFrame:
        return self.axes[0]

    @property
    def lon_axis(self) -> DataFrame:
        return self.axes[1]

    @cached_property
    def n_grid(self) -> int:
        return self.lat_axis.count() * self.lon_axis.count()

    def grid_cells(self) -> DataFrame:
        return dims.grid_cells(self.spark, self.lat_axis, self.lon_axis)

    def grid_points(self) -> DataFrame:
        return dims.grid_points(self.spark, self.lat_axis, self.lon_axis)

    def days(self) -> DataFrame:
        return dims.day_axis(
            [self.table("climate_cube"), self.table("r0_cube"), self.table("region_cube")],
            self.table("population_cube"),
        )

    def month_days(self, year: int, month: int) -> DataFrame:
        """The stored days of one month only, as time_points rows without ids.

        Day checks of a single month (map queries) need no ids, so the cube
        scans are restricted to the month and its time filter reaches the
        Parquet reader instead of scanning every time stamp of the lake.
        """
        lo = dt.datetime(year, month, 1)
        hi = dt.datetime(year + month // 12, month % 12 + 1, 1)
        in_month = (F.col("time") >= stamp(lo)) & (F.col("time") < stamp(hi))
        days = dims.day_axis(
            [self.table(n).where(in_month) for n in ("climate_cube", "r0_cube", "region_cube")],
            self.table("population_cube"),
        ).where(F.col("obs_date").between(lo.date(), (hi - dt.timedelta(days=1)).date()))
        d = F.col("obs_date")
        return days.select(
            F.lit(None).cast("int").alias("id"), d, F.year(d).alias("year"), F.month(d).alias("month"),
            F.dayofmonth(d).alias("day"),
        )

    @cached_property
    def time_points(self) -> DataFrame:
        return dims.time_points(self.days()).cache()

    def var_types(self) -> DataFrame:
        return dims.loadable_variables(self.table("source_manifest"))

    def cubes_for(self, variables: list[str] | None) -> dict[str, DataFrame]:
        """Gridded cubes holding any of the variables (all when ``None``)."""
        out = {}
        for name, cols in fx.GRID_VARIABLES.items():
            wanted = {c: v for c, v in cols.items() if variables is None or v in variables}
            if wanted:
                out[name] = wanted
        return out

    def grid_rows(
        self,
        variables: list[str] | None = None,
        box: Box | None = None,
        time_range: tuple | None = None,
    ) -> DataFrame:
        """Every cube value of the chosen variables as a long row, missing ones included.

        ``box`` and ``time_range`` (inclusive/exclusive timestamps) are
        applied to the raw cube columns, so they reach the Parquet scan.
        Columns: src_file, time, latitude, longitude, var_name, value.
        """
        parts = []
        for name, cols in self.cubes_for(variables).items():
            cube = self.table(name).where(box_predicate(box))
            if time_range is not None:
                lo, hi = time_range
                cube = cube.where((F.col("time") >= stamp(lo)) & (F.col("time") < stamp(hi)))
            parts.append(fx.cube_to_long(cube, cols, ["src_file", "time", "latitude", "longitude"]))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def grid_candidates(
        self,
        variables: list[str] | None = None,
        box: Box | None = None,
        time_range: tuple | None = None,
    ) -> DataFrame:
        """On-grid, non-missing candidate facts of the chosen variables."""
        rows = self.grid_rows(variables, box, time_range).where(fx.present("value"))
        return dims.on_grid(fx.with_day(rows), self.lat_axis, self.lon_axis)

    def grid_facts(self, variables: list[str] | None = None, **scope) -> DataFrame:
        """Stored-form grid facts (latest source wins) of the chosen variables."""
        return fx.grid_facts(self.grid_candidates(variables, **scope))

    def grid_facts_for(self, keys: DataFrame, columns: list[str]) -> DataFrame:
        """Grid facts of the requested keys only (``columns`` of ``keys``).

        The fact of a key depends only on that key's candidates, so
        restricting candidates before the per-key resolution gives the same
        facts while shuffling only what lookups ask for.
        """
        cand = fx.restrict_to_keys(self.grid_candidates(), keys, columns)
        return fx.grid_facts(cand)

    def region_candidates(self) -> DataFrame:
        return fx.known_regions(
            fx.region_candidates(self.table("region_cube")), self.table("region_shapes")
        )

    def region_facts(self) -> DataFrame:
        return fx.region_facts(self.region_candidates())

    def region_facts_for(self, keys: DataFrame, columns: list[str]) -> DataFrame:
        """Region facts of the requested keys only."""
        return fx.region_facts(fx.restrict_to_keys(self.region_candidates(), keys, columns))
