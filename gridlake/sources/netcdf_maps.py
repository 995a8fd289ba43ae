"""Write maps as classic NetCDF files through a Spark data source, and list what files hold.

Each task puts its files in a pending folder of the write.  Only when all tasks are done are
they moved to their place, so a failed or repeated task leaves no half file behind.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from gridlake.sources import netcdf

MAP_VALUE = "var_name string, obs_date date, place bigint, value double"
CONTENTS = (
    "struct<global_attributes: array<string>, n_latitudes: bigint, n_longitudes: bigint, "
    "declared: array<struct<name: string, unit: string, description: string>>>"
)


@dataclass
class Written(WriterCommitMessage):
    """The names of the files that a task has finished."""

    files: list[str]


def map_file(name: str, day: dt.date, values: np.ndarray, notes: dict, options: dict) -> bytes:
    """One map as a file.  ``values`` has a row for each latitude; attributes that are None are left out."""
    axes = {axis: np.array(options[axis]) for axis in ("latitude", "longitude")}
    sizes = {"time": 1} | {axis: len(at) for axis, at in axes.items()}
    days = np.array([(day - dt.date(1970, 1, 1)).days], dtype="f8")
    units = {"latitude": "degrees_north", "longitude": "degrees_east"}
    variables = {"time": (["time"], {"units": "days since 1970-01-01"}, days)}
    variables |= {axis: ([axis], {"units": units[axis]}, at) for axis, at in axes.items()}
    variables[name] = (list(sizes), {k: v for k, v in notes.items() if v is not None}, values)
    return netcdf.write_classic(sizes, options["attributes"], variables)


class MapWriter(DataSourceArrowWriter):
    """Writes sorted rows as one file for each variable and day."""

    def __init__(self, options: dict):
        self.options = options
        self.pending = f"_pending-{uuid.uuid4().hex}"

    def _folder(self) -> tuple[fs.FileSystem, str]:
        path = self.options["path"]
        if path.startswith("file:"):
            path = "/" + path.removeprefix("file:").lstrip("/")
        return fs.FileSystem.from_uri(path)

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, folder = self._folder()
        store.create_dir(f"{folder}/{self.pending}", recursive=True)
        shape = len(self.options["latitude"]), len(self.options["longitude"])
        now, values, files = None, np.empty(0), []

        def finish() -> None:
            name, day = now
            content = map_file(name, day, values.reshape(shape), self.options["notes"].get(name, {}), self.options)
            # a task that runs again must not write to the same file
            files.append(f"{quote(name, safe='')}_{day:%Y-%m-%d}.nc.{uuid.uuid4().hex}")
            with store.open_output_stream(f"{folder}/{self.pending}/{files[-1]}") as out:
                out.write(content)

        for batch in iterator:
            rows = pa.Table.from_batches([batch]).group_by(["var_name", "obs_date"], use_threads=False)
            for group in rows.aggregate([("place", "list"), ("value", "list")]).to_batches():
                columns = (group.column(c) for c in ("var_name", "obs_date", "place_list", "value_list"))
                for name, day, places, found in zip(*columns):
                    key = (name.as_py(), day.as_py())
                    if key != now:
                        if now:
                            finish()
                        now, values = key, np.full(shape[0] * shape[1], np.nan)
                    values[places.values.to_numpy()] = found.values.to_numpy()
        if now:
            finish()
        return Written(files)

    def commit(self, messages: list[Written | None]) -> None:
        store, folder = self._folder()
        store.create_dir(folder, recursive=True)  # without rows there may have been no task
        for message in messages:
            for file in message.files if message else []:
                store.move(f"{folder}/{self.pending}/{file}", f"{folder}/{file.rpartition('.')[0]}")
        self._clear(store, folder)

    def abort(self, messages: list[Written | None]) -> None:
        self._clear(*self._folder())

    def _clear(self, store: fs.FileSystem, folder: str) -> None:
        """Remove this write's own pending folder, with what failed tasks left in it."""
        if store.get_file_info(f"{folder}/{self.pending}").type == fs.FileType.Directory:
            store.delete_dir(f"{folder}/{self.pending}")


class NetcdfMaps(DataSource):
    """Sink for rows of ``MAP_VALUE``; ``place`` counts cells by latitude, then longitude."""

    @classmethod
    def name(cls) -> str:
        return "netcdf_maps"

    def writer(self, schema: StructType, overwrite: bool) -> MapWriter:
        return MapWriter({"path": self.options["path"]} | json.loads(self.options["layout"]))


def write_maps(maps: DataFrame, path: str, latitudes: list[float], longitudes: list[float], notes: dict, attributes: dict) -> None:
    """Write one file for each variable and day in ``maps`` (columns as ``MAP_VALUE``).

    ``path`` is a folder or a URI that Arrow can write to (file, s3, gs, abfs, hdfs).  A task
    holds one map at a time.  ``notes`` has the attributes of each variable by its name.
    """
    maps.sparkSession.dataSource.register(NetcdfMaps)
    layout = {"latitude": latitudes, "longitude": longitudes, "notes": notes, "attributes": attributes}
    in_order = maps.repartition("var_name", "obs_date").sortWithinPartitions("var_name", "obs_date")
    writer = in_order.select("var_name", "obs_date", "place", "value").write.format("netcdf_maps")
    writer.mode("append").option("layout", json.dumps(layout)).save(path)


def contents(data: bytes) -> dict:
    """The attributes, axis lengths and variables that a file's header tells."""
    header = netcdf.Header(data, len(data))
    sizes = dict(header.dims)
    gridded = {name: v.attributes for name, v in header.variables.items() if len(v.dims) == len(netcdf.AXES)}
    return {
        "global_attributes": sorted(header.attributes),
        "n_latitudes": sizes["latitude"],
        "n_longitudes": sizes["longitude"],
        "declared": [{"name": n, "unit": a.get("unit"), "description": a.get("description")} for n, a in gridded.items()],
    }


def list_maps(files: DataFrame) -> DataFrame:
    """What the files of :func:`write_maps` hold, read from their ``content``.

    Columns: var_name, ym, unit, description, global_attributes, n_latitudes, n_longitudes,
    n_values, min_value, max_value.
    """
    kind = DataType.fromDDL(CONTENTS)
    arrow_kind = to_arrow_type(kind)

    @F.arrow_udf(kind)
    def told(data: pa.Array) -> pa.Array:
        return pa.array([contents(d.as_py()) for d in data], arrow_kind)

    known = files.select("path", "content", told("content").alias("told")).select("path", "content", "told.*")
    values = netcdf.declared_values(known).groupBy(F.col("src_file").alias("path"), "var_name", "time").agg(
        F.count("*").alias("n_values"), F.min("value").alias("min_value"), F.max("value").alias("max_value")
    )
    by_variable = known.drop("content").withColumn("v", F.explode("declared")).withColumn("var_name", F.col("v.name"))
    ym = (F.year("time") * 100 + F.month("time")).alias("ym")
    return by_variable.join(values, ["path", "var_name"]).select(
        "var_name", ym, "v.unit", "v.description", "global_attributes", "n_latitudes", "n_longitudes",
        "n_values", "min_value", "max_value",
    )
