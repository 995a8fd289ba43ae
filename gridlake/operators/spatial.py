"""Point-in-polygon joins between grid points and region shapes.

Spark has no spatial predicate, so the join is spelled out:

1. every polygon part gets its bounding box and its edge list (all rings);
2. each part is listed once per coarse tile its box touches, and each point
   computes its own tile -- an **equi-join on the tile key** pairs them, so
   no point is tested against far-away shapes and no cross join is needed;
3. a bounding-box filter and an exact test (on an edge, or an odd number of
   ray crossings over all rings) decide membership; boundaries count.

The test is exact for axis-aligned edges on grid lines; for slanted edges
a point within rounding distance may fall either way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.functions.geo import covers_point, geometry_bounds, ring_edges

DEFAULT_TILE_DEGREES = 1.0


def polygon_parts(regions: DataFrame, code: str = "nuts_id", geometry: str = "geometry") -> DataFrame:
    """One row per polygon part: code, part, bounding box and edges."""
    parts = regions.select(F.col(code).alias("nuts_id"), F.posexplode(geometry).alias("part", "polygon"))
    b = geometry_bounds(F.array(F.col("polygon")))
    return parts.select(
        "nuts_id",
        "part",
        b["xmin"].alias("pxmin"),
        b["ymin"].alias("pymin"),
        b["xmax"].alias("pxmax"),
        b["ymax"].alias("pymax"),
        ring_edges(F.col("polygon")).alias("edges"),
    ).where(F.col("pxmin").isNotNull())


def _tile(c, size: float):
    return F.floor(c / F.lit(size)).cast("long")


def part_tiles(parts: DataFrame, tile: float) -> DataFrame:
    """Each part repeated for every tile its bounding box touches.

    Each copy keeps only the edges that can matter for a point of its tile:
    a point lies on an edge, or its ray towards +x crosses one, only when the
    edge spans the point's latitude and does not lie wholly west of it.  So
    edges outside the tile's latitude band (widened by a small margin
    against rounding) or west of the tile are dropped; the membership test
    stays exact while large polygons are tested edge by edge only locally.
    """
    tiled = parts.select(
        "*",
        F.explode(F.sequence(_tile(F.col("pxmin"), tile), _tile(F.col("pxmax"), tile))).alias("tx"),
    ).select(
        "*",
        F.explode(F.sequence(_tile(F.col("pymin"), tile), _tile(F.col("pymax"), tile))).alias("ty"),
    )
    margin = tile * 1e-6
    lo_y = F.col("ty") * F.lit(tile) - F.lit(margin)
    hi_y = (F.col("ty") + 1) * F.lit(tile) + F.lit(margin)
    lo_x = F.col("tx") * F.lit(tile) - F.lit(margin)
    local = F.filter(
        "edges",
        lambda e: (F.least(e["y1"], e["y2"]) <= hi_y)
        & (F.greatest(e["y1"], e["y2"]) >= lo_y)
        & (F.greatest(e["x1"], e["x2"]) >= lo_x),
    )
    return tiled.withColumn("edges", local)


def region_membership(
    points: DataFrame, regions: DataFrame, tile: float = DEFAULT_TILE_DEGREES
) -> DataFrame:
    """(nuts_id, point) pairs where the region covers the point, boundaries included.

    ``points`` has id, latitude, longitude; ``regions`` has nuts_id and
    geometry.  A point on a shared edge belongs to every region touching it.
    Columns: nuts_id, grid_id, latitude, longitude.
    """
    tiles = part_tiles(polygon_parts(regions), tile)
    pts = points.select(
        F.col("id").alias("grid_id"),
        "latitude",
        "longitude",
        _tile(F.col("longitude"), tile).alias("tx"),
        _tile(F.col("latitude"), tile).alias("ty"),
    )
    cand = pts.join(tiles, ["tx", "ty"]).where(
        F.col("longitude").between(F.col("pxmin"), F.col("pxmax"))
        & F.col("latitude").between(F.col("pymin"), F.col("pymax"))
    )
    hit = cand.where(covers_point(F.col("edges"), F.col("longitude"), F.col("latitude")))
    return hit.select("nuts_id", "grid_id", "latitude", "longitude").distinct()


def points_in_regions(points: DataFrame, regions: DataFrame, tile: float = DEFAULT_TILE_DEGREES) -> DataFrame:
    """Distinct points covered by any of the regions, ordered by id.

    No regions gives no rows.  Columns: id, latitude, longitude.
    """
    m = region_membership(points, regions, tile)
    return (
        m.select(F.col("grid_id").alias("id"), "latitude", "longitude").distinct().orderBy("id")
    )
