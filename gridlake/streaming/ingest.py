"""Continuous ingest of cube rows into the lake's fact tables.

Input files are read as a file stream with a declared schema.  Each micro-batch is
reduced to one row per fact key (greatest source file, then latest time stamp) and
added to a log of batches (:mod:`gridlake.plans.fact_log`):

* stored facts keep the winning row's ``src_file`` and ``time`` beside the value, so
  that a late correction can be compared with what is stored;
* a batch writes only files of its own.  One that is replayed after a failure or a
  restart replaces them, so there is no loss and no repeat wherever the job was stopped;
* ``FactLog.compact`` puts batches together, apart from the stream.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from gridlake import schemas
from gridlake.operators import dimensions as dims
from gridlake.operators import facts as fx
from gridlake.plans.fact_log import FactLog
from gridlake.session import new_run_dir
from gridlake.sources.tables import input_glob, read_input

PROVENANCE = [StructField("src_file", StringType()), StructField("time", TimestampNTZType())]

STREAM_GRID_FACTS = StructType(list(schemas.GRID_VALUES.fields) + PROVENANCE)
STREAM_REGION_FACTS = StructType(list(schemas.REGION_VALUES.fields) + PROVENANCE)

# declared schema of a stream of gridded cube files (climate and R0 columns)
GRID_STREAM_INPUT = StructType(
    schemas.INPUTS["climate_cube"].fields + [StructField("R0", schemas.INPUTS["r0_cube"]["R0"].dataType)]
)


def stream_name(checkpoint_dir: str) -> str:
    """A name for the stream that a checkpoint folder belongs to, also after a restart."""
    return hashlib.sha256(checkpoint_dir.rstrip("/").encode()).hexdigest()[:16]


def grid_batch_candidates(batch: DataFrame, lat_axis: DataFrame, lon_axis: DataFrame) -> DataFrame:
    """Present, on-grid t2m/tp/R0 candidates of one micro-batch."""
    cols = {"t2m": "t2m", "tp": "tp", "R0": "R0"}
    long = fx.cube_to_long(batch, cols, ["src_file", "time", "latitude", "longitude"])
    cand = fx.with_day(long.where(fx.present("value")))
    return dims.on_grid(cand, lat_axis, lon_axis)


def run_grid_ingest(
    spark: SparkSession,
    source_path: str,
    grid_cube: DataFrame,
    lake_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 16,
) -> FactLog:
    """Ingest every available cube file; restartable from ``checkpoint_dir``.

    ``grid_cube`` defines the grid (its latitude and longitude axes).  The
    query runs with an available-now trigger and stops when all files seen
    at its start are processed; running it again resumes where it stopped.
    """
    lat_axis, lon_axis = (a.cache() for a in dims.grid_axes(grid_cube))
    log = FactLog(
        spark, f"{lake_dir}/grid_values", STREAM_GRID_FACTS, fx.GRID_KEY, ["var_name", "ym"]
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        log.add(grid_batch_candidates(batch, lat_axis, lon_axis), stream_name(checkpoint_dir), batch_id)

    stream = (
        spark.readStream.schema(GRID_STREAM_INPUT)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_path)
    )
    q = (
        stream.writeStream.foreachBatch(upsert)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return log


def run_region_ingest(
    spark: SparkSession,
    source_path: str,
    region_shapes: DataFrame,
    lake_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 16,
) -> FactLog:
    """Ingest regional cube files; rows with unknown codes go to a quarantine table."""
    codes = region_shapes.select(F.col("NUTS_ID").alias("nuts_id")).cache()
    log = FactLog(
        spark, f"{lake_dir}/region_values", STREAM_REGION_FACTS, fx.REGION_KEY, ["var_name"]
    )
    quarantine = f"{lake_dir}/_quarantine/unknown_region_rows"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        cand = fx.region_candidates(batch)
        unknown = batch.join(codes.withColumnRenamed("nuts_id", "NUTS_ID"), "NUTS_ID", "left_anti")
        # one folder per batch id: a replayed batch overwrites its own rows
        unknown.write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")
        log.add(cand.join(codes, "nuts_id", "left_semi"), stream_name(checkpoint_dir), batch_id)

    stream = (
        spark.readStream.schema(schemas.INPUTS["region_cube"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_path)
    )
    q = (
        stream.writeStream.foreachBatch(upsert)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return log


def stream_grid_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the climate and R0 cube files into grid facts; return the stored facts."""
    run = new_run_dir(spark, "stream-grid")
    source = input_glob(data_dir, ["climate_cube", "r0_cube"])
    log = run_grid_ingest(
        spark, source, read_input(spark, data_dir, "climate_cube"), f"{run}/lake", f"{run}/checkpoint"
    )
    return log.read().select(*[f.name for f in schemas.GRID_VALUES])


def stream_region_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the regional cube into regional facts; return the stored facts."""
    run = new_run_dir(spark, "stream-region")
    source = input_glob(data_dir, ["region_cube"])
    log = run_region_ingest(
        spark, source, read_input(spark, data_dir, "region_shapes"), f"{run}/lake", f"{run}/checkpoint"
    )
    return log.read().select(*[f.name for f in schemas.REGION_VALUES])
