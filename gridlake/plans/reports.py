"""Reports that are answered from a stored lake."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.operators.components import materialize
from gridlake.operators.facts import present
from gridlake.operators.stats import month_start_facts
from gridlake.plans.lake import Lake

#: Degrees of the finest blocks, and how many blocks of one level make a side of the next.
FINEST_BLOCK = 0.5
COARSER = (5, 4)


def population_at_risk(lake: Lake, threshold: float = 1.0) -> DataFrame:
    """People who live where R0 reaches ``threshold``, per region and month.

    Only the partitions of R0 and of the population are read.  A point counts if it has both
    facts on the first day of the month; one on a shared border counts in each region.
    Columns: nuts_id, ym, n_cells, people, people_at_risk, share (NULL without people).
    """
    facts = month_start_facts(lake.read("grid_values"))
    cell = ["ym", "latitude", "longitude"]
    r0 = facts.where("var_name = 'R0'").select(*cell, F.col("value").alias("r0"))
    people = facts.where("var_name = 'total-population'").select(*cell, F.col("value").alias("people"))
    counted = r0.join(people, cell).withColumn("risk", F.when(F.col("r0") >= threshold, F.col("people")).otherwise(0.0))
    by_region = counted.join(lake.region_cells(), ["latitude", "longitude"]).groupBy("nuts_id", "ym")
    summed = by_region.agg(
        F.count("*").alias("n_cells"), F.sum("people").alias("people"), F.sum("risk").alias("people_at_risk")
    )
    share = F.when(F.col("people") != 0, F.col("people_at_risk") / F.col("people"))
    return summed.withColumn("share", share)


def map_overviews(facts: DataFrame) -> DataFrame:
    """Every variable and month on blocks of 0.5, 2.5 and 10 degrees.

    The facts are read once, for the finest blocks; each coarser level adds up the one below.
    Blocks are numbered from the equator and the prime meridian, so that they nest on both
    sides.  Infinite values are left out.
    Columns: var_name, ym, block_size, south, west, n_cells, mean_value, min_value, max_value.
    """
    finite = present("value") & (F.abs("value") < float("inf"))
    block = {name: F.floor(F.col(name) / FINEST_BLOCK) for name in ("latitude", "longitude")}
    placed = month_start_facts(facts).where(finite).select(
        "var_name", "ym", block["latitude"].alias("row"), block["longitude"].alias("column"), "value"
    )
    key = ["var_name", "ym", "row", "column"]
    level = materialize(
        placed.groupBy(*key).agg(
            F.count("*").alias("n_cells"), F.sum("value").alias("total"),
            F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        )
    )
    size, found = FINEST_BLOCK, None
    for times in (*COARSER, None):
        told = level.select(
            "var_name", "ym", F.lit(size).alias("block_size"), (F.col("row") * size).alias("south"),
            (F.col("column") * size).alias("west"), "n_cells", (F.col("total") / F.col("n_cells")).alias("mean_value"),
            "min_value", "max_value",
        )
        found = told if found is None else found.unionByName(told)
        if times:
            size *= times
            wider = level.withColumns({c: F.floor(F.col(c) / times) for c in ("row", "column")})
            level = wider.groupBy(*key).agg(
                F.sum("n_cells").alias("n_cells"), F.sum("total").alias("total"),
                F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"),
            )
    return found
