"""Plan shapes that matter at scale, and results that do not depend on partitioning."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from gridlake import schemas
from gridlake.plans.lake import Lake

# read queries and reports whose plans run entirely in the JVM
JVM_ONLY = [
    "grid_map", "region_map", "grid_value_lookup", "region_value_lookup", "request_series",
    "points_in_regions", "region_grid_membership", "zonal_region_means", "monthly_coverage",
    "publish_grid_maps", "publish_region_maps", "yearly_to_monthly", "long_to_cube",
    "find_duplicate_keys", "validate_load_batch", "transmission_season_length",
    "region_season_length", "t2m_monthly_anomalies", "region_rollup_check",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_stored_facts_are_pruned_by_partition(spark, scratch_dir):
    lake = Lake(spark, os.path.join(scratch_dir, "lake"))
    import datetime as dt

    rows = [(v, ym, dt.date(ym // 100, ym % 100, 1), 40.0, 0.0, 1.0) for v in ("t2m", "tp") for ym in (201701, 201702)]
    lake.append("grid_values", spark.createDataFrame(rows, schemas.GRID_VALUES))
    q = lake.read("grid_values").where((F.col("var_name") == "tp") & (F.col("ym") == 201702) & (F.col("latitude") >= 40.0))
    plan = _plan(q)
    assert "PartitionFilters: [isnotnull(var_name" in plan and "(ym#" in plan
    assert "PushedFilters: [IsNotNull(latitude), GreaterThanOrEqual(latitude,40.0)]" in plan
    assert q.count() == 1
