"""Read raw input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.schemas import INPUTS


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the declared schema of ``name``.

    Parquet matches columns by name, so the declared schema also prunes:
    Catalyst narrows ``ReadSchema`` to the columns a query uses.
    """
    if name not in INPUTS:
        raise ValueError(f"unknown input table {name!r}")
    return spark.read.schema(INPUTS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def input_glob(data_dir: str, names: list[str]) -> str:
    """A path pattern matching the input tables ``names`` of ``data_dir``.

    File streams need a folder or a pattern, never a single file; a brace
    pattern works for single-file tables and for folders of part files.
    """
    for n in names:
        if n not in INPUTS:
            raise ValueError(f"unknown input table {n!r}")
    return f"{data_dir.rstrip('/')}/{{{','.join(names)}}}.parquet"


def nan_to_null(column: Column | str) -> Column:
    """NaN becomes NULL; every other value (zeros, infinities) is kept.

    Inside Spark NaN equals itself and sorts above all numbers, so a missing
    cube cell must become NULL before it meets joins, sorts or aggregates.
    """
    c = F.col(column) if isinstance(column, str) else column
    return F.nanvl(c, F.lit(None).cast("double"))
