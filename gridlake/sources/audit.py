"""Audit declared source files against the files present in the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_LEVEL = "bronze"


def expected_paths(manifest: DataFrame) -> DataFrame:
    """Lake path of every manifest entry: ``<level of first variable>/<filename>``.

    A NULL level means the bronze folder.  Columns: entry_id, path, filehash.
    """
    first = F.try_element_at(F.col("var_name"), F.lit(1))  # NULL for an empty list
    level = F.coalesce(first["level"], F.lit(DEFAULT_LEVEL))
    return manifest.select(
        "entry_id", F.concat(level, F.lit("/"), F.col("filename")).alias("path"), "filehash"
    )


def audit_source_files(manifest: DataFrame, lake_files: DataFrame) -> DataFrame:
    """Status of every declared file: ``ok``, ``missing`` or ``mismatch``.

    The SHA-256 is computed in the scan stage of the lake files, so only
    (path, size, hash) -- never file content -- is shuffled into the join.
    Empty files hash like any other.  Columns: entry_id, path, status,
    actual_hash, size.
    """
    hashed = lake_files.select("path", "size", F.sha2(F.col("content"), 256).alias("actual_hash"))
    j = expected_paths(manifest).join(hashed, "path", "left")
    status = (
        F.when(F.col("actual_hash").isNull(), F.lit("missing"))
        .when(F.col("actual_hash") == F.col("filehash"), F.lit("ok"))
        .otherwise(F.lit("mismatch"))
    )
    return j.select("entry_id", "path", status.alias("status"), "actual_hash", "size")
