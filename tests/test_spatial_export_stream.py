"""Point-in-polygon against brute force, export round trips, stream restarts."""

from __future__ import annotations

import datetime as dt
import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gridlake import schemas
from gridlake.operators import spatial
from gridlake.streaming.ingest import run_grid_ingest


def _covers(polygon, px, py):
    """Brute force: on any ring edge, or an odd number of ray crossings."""
    crossings = 0
    for ring in polygon:
        pts = ring if ring[0] == ring[-1] else ring + [ring[0]]
        for (x1, y1), (x2, y2) in zip(pts, pts[1:]):
            cross = (x2 - x1) * (py - y1) - (px - x1) * (y2 - y1)
            if cross == 0 and min(x1, x2) <= px <= max(x1, x2) and min(y1, y2) <= py <= max(y1, y2):
                return True
            if (y1 > py) != (y2 > py) and (cross > 0 if y2 > y1 else cross < 0):
                crossings += 1
    return crossings % 2 == 1


def _geom(polygons):
    return [[[{"x": float(x), "y": float(y)} for x, y in ring] for ring in poly] for poly in polygons]


SHAPES = {
    # square with a square hole: hole edges count as boundary
    "HOLE": [[[(0, 0), (4, 0), (4, 4), (0, 4), (0, 0)], [(1, 1), (3, 1), (3, 3), (1, 3), (1, 1)]]],
    # two parts, the second one open (not closed by its last vertex)
    "TWO": [[[(5, 0), (6, 0), (6, 1), (5, 1), (5, 0)]], [[(7, 2), (9, 2), (9, 3), (7, 3)]]],
    # a corner cut by a slanted edge through grid points
    "CUT": [[[(0, 5), (4, 5), (4, 7), (2, 9), (0, 9), (0, 5)]]],
    # a shape spanning many tiles, touching others at edges
    "BIG": [[[(-2, -2), (10, -2), (10, 0), (-2, 0), (-2, -2)]]],
}


def test_membership_matches_brute_force(spark):
    lats = [y / 2 for y in range(-6, 21)]
    lons = [x / 2 for x in range(-6, 23)]
    points = [(i + 1, la, lo) for i, (la, lo) in enumerate((a, b) for a in lats for b in lons)]
    pts = spark.createDataFrame(points, "id long, latitude double, longitude double")
    regions = spark.createDataFrame([(k, _geom(v)) for k, v in SHAPES.items()],
                                    "nuts_id string, geometry array<array<array<struct<x:double,y:double>>>>")
    expected = {(k, pid) for k, polys in SHAPES.items() for pid, la, lo in points
                if any(_covers([list(r) for r in poly], lo, la) for poly in polys)}
    for tile in (1.0, 0.7, 5.0):
        got = {(r["nuts_id"], r["grid_id"]) for r in spatial.region_membership(pts, regions, tile).collect()}
        assert got == expected, tile
    ids = [r["id"] for r in spatial.points_in_regions(pts, regions.where("nuts_id = 'HOLE'")).collect()]
    assert ids == sorted({pid for k, pid in expected if k == "HOLE"})
    assert spatial.points_in_regions(pts, regions.where("false")).count() == 0


def test_rectangle_membership_equals_box_filter(spark):
    rnd = random.Random(7)
    pts = spark.createDataFrame([(i + 1, rnd.choice(range(40)) / 4, rnd.choice(range(40)) / 4) for i in range(400)],
                                "id long, latitude double, longitude double").dropDuplicates(["latitude", "longitude"])
    for _ in range(3):
        s, n = sorted(rnd.sample(range(40), 2))
        w, e = sorted(rnd.sample(range(40), 2))
        s, n, w, e = s / 4, n / 4, w / 4, e / 4
        rect = [[[(w, s), (e, s), (e, n), (w, n), (w, s)]]]
        regions = spark.createDataFrame([("R", _geom(rect))], "nuts_id string, geometry array<array<array<struct<x:double,y:double>>>>")
        got = {r["id"] for r in spatial.points_in_regions(pts, regions).collect()}
        box = {r["id"] for r in pts.where(F.col("latitude").between(s, n) & F.col("longitude").between(w, e)).collect()}
        assert got == box


def test_stream_ingest_resumes_without_loss_or_repeats(spark, scratch_dir):
    src = os.path.join(scratch_dir, "incoming")
    cube_schema = "src_file string, time timestamp_ntz, latitude double, longitude double, t2m double, tp double, R0 double"
    t = dt.datetime(2017, 1, 1)
    first = [("a", t, 40.0, 0.0, 1.0, 0.0, None), ("a", t, 40.0, 0.0, 1.0, 0.0, None), ("a", t, 40.0, 5.0, float("nan"), 2.0, None)]
    late = [("b", t, 40.0, 0.0, 1.5, None, 0.7), ("b", t, 41.0, 0.0, 8.0, None, None)]  # correction; an off-grid cell
    spark.createDataFrame(first, cube_schema).coalesce(1).write.parquet(os.path.join(src, "part1"))
    grid = spark.createDataFrame([(None, None, 40.0, 0.0, None, None), (None, None, 40.0, 5.0, None, None)],
                                 schemas.INPUTS["climate_cube"])
    lake, ckpt = os.path.join(scratch_dir, "lake"), os.path.join(scratch_dir, "ckpt")
    pattern = os.path.join(src, "*")
    run_grid_ingest(spark, pattern, grid, lake, ckpt)
    spark.createDataFrame(late, cube_schema).coalesce(1).write.parquet(os.path.join(src, "part2"))
    merger = run_grid_ingest(spark, pattern, grid, lake, ckpt)  # restart from the checkpoint
    merger = run_grid_ingest(spark, pattern, grid, lake, ckpt)  # nothing new: no change
    got = sorted((r["var_name"], r["longitude"], r["value"]) for r in merger.read().collect())
    assert got == [("R0", 0.0, 0.7), ("t2m", 0.0, 1.5), ("tp", 0.0, 0.0), ("tp", 5.0, 2.0)]
