"""Option-driven readers of cube rows.

The options (variables, time range, box) become a column projection and
plain predicates on the raw columns, so the Parquet reader prunes columns
and row groups; results never depend on how the files are split.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.functions.timeparts import stamp
from gridlake.operators.filters import Box, box_predicate
from gridlake.schemas import INPUTS
from gridlake.sources.tables import nan_to_null


def scan_grid_cube(
    spark: SparkSession,
    path: str,
    variables: list[str],
    time_from: dt.datetime | None = None,
    time_to: dt.datetime | None = None,
    box: Box | None = None,
    schema_name: str = "climate_cube",
) -> DataFrame:
    """Gridded cube rows inside the options, repeats kept, NaN as NULL.

    ``time_from`` and ``time_to`` are inclusive.  Columns: src_file, time,
    latitude, longitude and the requested variables.
    """
    schema = INPUTS[schema_name]
    unknown = [v for v in variables if v not in schema.fieldNames()]
    if unknown:
        raise ValueError(f"variables {unknown} are not columns of {schema_name}")
    df = spark.read.schema(schema).parquet(path)
    cond = box_predicate(box)
    if time_from is not None:
        cond = cond & (F.col("time") >= stamp(time_from))
    if time_to is not None:
        cond = cond & (F.col("time") <= stamp(time_to))
    return df.where(cond).select(
        "src_file", "time", "latitude", "longitude", *[nan_to_null(F.col(v)).alias(v) for v in variables]
    )


def scan_region_cube(spark: SparkSession, path: str, variables: list[str]) -> DataFrame:
    """Regional cube rows, codes exactly as stored, NaN as NULL, repeats kept.

    Columns: src_file, time, nuts_id, and the requested variables.
    """
    schema = INPUTS["region_cube"]
    df = spark.read.schema(schema).parquet(path)
    return df.select(
        "src_file", "time", F.col("NUTS_ID").alias("nuts_id"), *[nan_to_null(F.col(v)).alias(v) for v in variables]
    )
