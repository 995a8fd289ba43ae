"""Connected areas of qualifying grid cells (4-neighbourhood), per month.

The job runs in three distributed steps:

1. **Runs.**  Within one grid row, qualifying cells with consecutive
   longitude positions form a run (gaps-and-islands with a window over the
   row).  A run is labelled by its smallest grid id.
2. **Run graph.**  Vertically adjacent cells (same longitude position, next
   latitude position) link their runs -- an equi-join on the cell key, so
   each qualifying cell produces at most one link and no pairs are enumerated.
3. **Labels.**  The connected components of the run graph, found in a number
   of rounds that grows with the logarithm of the largest area.

An area is labelled by its smallest grid id, which is the label of one of its runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlake.operators.components import connected_components, materialize


def cell_runs(cells: DataFrame) -> DataFrame:
    """Cells with the label of their horizontal run.

    ``cells``: ym, grid_id, lat_pos, lon_pos.  Adds ``run``.
    """
    row = Window.partitionBy("ym", "lat_pos").orderBy("lon_pos")
    g = cells.withColumn("_grp", F.col("lon_pos") - F.row_number().over(row))
    run = Window.partitionBy("ym", "lat_pos", "_grp")
    return g.withColumn("run", F.min("grid_id").over(run)).drop("_grp")


def run_links(runs: DataFrame) -> DataFrame:
    """Links (a, b) between vertically touching runs, each a struct of ym and run."""
    upper = runs.select("ym", (F.col("lat_pos") - 1).alias("lat_pos"), "lon_pos", F.col("run").alias("other"))
    touching = runs.join(upper, ["ym", "lat_pos", "lon_pos"])
    return touching.select(
        F.struct("ym", "run").alias("a"), F.struct("ym", F.col("other").alias("run")).alias("b")
    )


def connected_areas(cells: DataFrame) -> DataFrame:
    """Cluster id (smallest grid id of the connected area) of every cell.

    ``cells``: ym, grid_id, lat_pos, lon_pos of the qualifying cells.
    Returns ym, grid_id, cluster_id.
    """
    runs = materialize(cell_runs(cells))
    areas = connected_components(run_links(runs)).select(
        F.col("node.ym").alias("ym"), F.col("node.run").alias("run"), F.col("component.run").alias("area")
    )
    return runs.join(areas, ["ym", "run"], "left").select(
        "ym", "grid_id", F.coalesce("area", "run").alias("cluster_id")
    )
