"""Declared schemas of the raw inputs and of the lake's stored tables.

Inputs are always read with these schemas, never inferred, so a file with a
stray column type fails loudly instead of silently changing a query.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

VERTEX = StructType([StructField("x", DoubleType()), StructField("y", DoubleType())])
# multipolygon: polygons -> rings (first one outer) -> vertices
MULTIPOLYGON = ArrayType(ArrayType(ArrayType(VERTEX)))

VARIABLE_ENTRY = StructType(
    [
        StructField("type", StringType()),
        StructField("name", StringType()),
        StructField("unit", StringType()),
        StructField("grid", StringType()),
        StructField("level", StringType()),
        StructField("description", StringType()),
    ]
)

CUBE_KEYS = [
    StructField("src_file", StringType()),
    StructField("time", TimestampNTZType()),
    StructField("latitude", DoubleType()),
    StructField("longitude", DoubleType()),
]

INPUTS: dict[str, StructType] = {
    "climate_cube": StructType(
        CUBE_KEYS + [StructField("t2m", DoubleType()), StructField("tp", DoubleType())]
    ),
    "r0_cube": StructType(CUBE_KEYS + [StructField("R0", DoubleType())]),
    "population_cube": StructType(
        CUBE_KEYS + [StructField("total_population", DoubleType())]
    ),
    "region_cube": StructType(
        [
            StructField("src_file", StringType()),
            StructField("time", TimestampNTZType()),
            StructField("NUTS_ID", StringType()),
            StructField("R0", DoubleType()),
            StructField("t2m_mean", DoubleType()),
        ]
    ),
    "region_shapes": StructType(
        [
            StructField("NUTS_ID", StringType()),
            StructField("LEVL_CODE", IntegerType()),
            StructField("CNTR_CODE", StringType()),
            StructField("NAME_LATN", StringType()),
            StructField("NUTS_NAME", StringType()),
            StructField("MOUNT_TYPE", DoubleType()),
            StructField("URBN_TYPE", DoubleType()),
            StructField("COAST_TYPE", DoubleType()),
            StructField("geometry", MULTIPOLYGON),
        ]
    ),
    "source_manifest": StructType(
        [
            StructField("entry_id", LongType()),
            StructField("filename", StringType()),
            StructField("host", StringType()),
            StructField("url", StringType()),
            StructField("filehash", StringType()),
            StructField("description", StringType()),
            StructField("var_name", ArrayType(VARIABLE_ENTRY)),
        ]
    ),
    "lake_files": StructType(
        [
            StructField("path", StringType()),
            StructField("size", LongType()),
            StructField("modified", TimestampNTZType()),
            StructField("content", BinaryType()),
        ]
    ),
    "cube_files": StructType(
        [
            StructField("path", StringType()),
            StructField("size", LongType()),
            StructField("modified", TimestampNTZType()),
            StructField("content", BinaryType()),
            StructField(
                "declared",
                ArrayType(StructType([StructField(n, StringType()) for n in ("name", "unit", "description")])),
            ),
        ]
    ),
    "value_requests": StructType(
        [
            StructField("request_id", LongType()),
            StructField("var_name", StringType()),
            StructField("latitude", DoubleType()),
            StructField("longitude", DoubleType()),
            StructField("nuts_id", StringType()),
            StructField("year", IntegerType()),
            StructField("month", IntegerType()),
            StructField("day", IntegerType()),
        ]
    ),
}

# ---- stored tables -------------------------------------------------------

GRID_VALUES = StructType(
    [
        StructField("var_name", StringType()),
        StructField("ym", IntegerType()),
        StructField("obs_date", DateType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("value", DoubleType()),
    ]
)

REGION_VALUES = StructType(
    [
        StructField("var_name", StringType()),
        StructField("ym", IntegerType()),
        StructField("obs_date", DateType()),
        StructField("nuts_id", StringType()),
        StructField("value", DoubleType()),
    ]
)

GRID_POINTS = StructType(
    [
        StructField("id", LongType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("ewkt", StringType()),
    ]
)

TIME_POINTS = StructType(
    [
        StructField("id", IntegerType()),
        StructField("obs_date", DateType()),
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
        StructField("day", IntegerType()),
    ]
)

VAR_TYPES = StructType(
    [
        StructField("id", IntegerType()),
        StructField("name", StringType()),
        StructField("unit", StringType()),
        StructField("description", StringType()),
    ]
)

REGIONS = StructType(
    [
        StructField("nuts_id", StringType()),
        StructField("levl_code", IntegerType()),
        StructField("cntr_code", StringType()),
        StructField("name_latn", StringType()),
        StructField("nuts_name", StringType()),
        StructField("mount_type", DoubleType()),
        StructField("urbn_type", DoubleType()),
        StructField("coast_type", DoubleType()),
        StructField("geometry", MULTIPOLYGON),
        StructField("xmin", DoubleType()),
        StructField("ymin", DoubleType()),
        StructField("xmax", DoubleType()),
        StructField("ymax", DoubleType()),
    ]
)

STORED: dict[str, StructType] = {
    "regions": REGIONS,
    "var_types": VAR_TYPES,
    "grid_points": GRID_POINTS,
    "time_points": TIME_POINTS,
    "grid_values": GRID_VALUES,
    "region_values": REGION_VALUES,
}

# physical layout of the stored tables
PARTITION_COLUMNS: dict[str, list[str]] = {
    "grid_values": ["var_name", "ym"],
    "region_values": ["var_name"],
}

# sort order of rows inside each file: Parquet row-group statistics on these
# columns let box and date filters skip row groups
SORT_COLUMNS: dict[str, list[str]] = {
    "grid_values": ["latitude", "longitude"],
    "region_values": ["obs_date", "nuts_id"],
}

VIOLATIONS = StructType(
    [
        StructField("kind", StringType()),
        StructField("var_name", StringType()),
        StructField("obs_date", DateType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("n", LongType()),
    ]
)

REGION_VIOLATIONS = StructType(
    [
        StructField("kind", StringType()),
        StructField("var_name", StringType()),
        StructField("obs_date", DateType()),
        StructField("nuts_id", StringType()),
        StructField("n", LongType()),
    ]
)

REGION_CELLS = StructType(
    [
        StructField("nuts_id", StringType()),
        StructField("grid_id", LongType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
    ]
)

REGION_MEANS = StructType(
    [
        StructField("nuts_id", StringType()),
        StructField("n_cells", LongType()),
        StructField("mean_value", DoubleType()),
        StructField("var_name", StringType()),
        StructField("ym", IntegerType()),
    ]
)

TABLE_COUNTS = StructType(
    [StructField("table_name", StringType()), StructField("row_count", LongType())]
)

__all__ = [
    "GRID_POINTS",
    "GRID_VALUES",
    "INPUTS",
    "MULTIPOLYGON",
    "PARTITION_COLUMNS",
    "SORT_COLUMNS",
    "REGIONS",
    "REGION_CELLS",
    "REGION_MEANS",
    "REGION_VALUES",
    "REGION_VIOLATIONS",
    "STORED",
    "TABLE_COUNTS",
    "TIME_POINTS",
    "VAR_TYPES",
    "VIOLATIONS",
]
