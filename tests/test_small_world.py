"""A small world whose results can be worked out by hand.

Three latitudes, two longitudes and three months of soil temperature, one cell missing and one
month stamped at noon.  All numbers, codes and names are made up for these tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from gridlake import schemas
from gridlake.operators import dimensions as dims
from gridlake.operators import facts as fx
from gridlake.operators import filters as flt
from gridlake.operators import spatial, temporal
from gridlake.plans import queries

SOUTH_TO_NORTH, WEST_TO_EAST = (-2.5, -2.0, -1.5), (33.0, 33.5)
STAMPS = (dt.datetime(2009, 11, 1), dt.datetime(2009, 12, 1, 12), dt.datetime(2010, 1, 1))
DAYS = [(i, t.date(), t.year, t.month, 1) for i, t in enumerate(STAMPS, 1)]
GAP = (1, -2.0, 33.5)  # month, latitude and longitude without a value
NAMED = [(4, "soil", "K", "soil temperature")]


def soil(month: int, latitude: float, longitude: float) -> float:
    """A value that tells where and when it belongs."""
    return float("nan") if (month, latitude, longitude) == GAP else 1000 * month + 10 * latitude + longitude


@pytest.fixture()
def cube(spark):
    rows = [
        ("only", t, la, lo, soil(m, la, lo)) for m, t in enumerate(STAMPS) for la in SOUTH_TO_NORTH for lo in WEST_TO_EAST
    ]
    return spark.createDataFrame(rows, "src_file string, time timestamp_ntz, latitude double, longitude double, soil double")


@pytest.fixture()
def facts(cube):
    long = fx.cube_to_long(cube, {"soil": "soil"}, ["src_file", "time", "latitude", "longitude"])
    return fx.grid_facts(fx.with_day(long.where(fx.present("value"))))


@pytest.fixture()
def points(spark, cube):
    return dims.grid_points(spark, *dims.grid_axes(cube))


def test_cells_are_numbered_from_the_south_west(points):
    found = {r.id: (r.latitude, r.longitude, r.ewkt) for r in points.collect()}
    assert len(found) == 6 and found[6][:2] == (-1.5, 33.5)
    assert found[2] == (-2.5, 33.5, "SRID=4326;POINT(33.5 -2.5)")


def test_a_missing_cell_gives_no_fact_and_noon_counts_as_its_day(facts):
    per_day = {r.obs_date: r["count"] for r in facts.groupBy("obs_date").count().collect()}
    assert per_day == {STAMPS[0].date(): 6, dt.date(2009, 12, 1): 5, STAMPS[2].date(): 6}


def test_december_map_inside_a_box(spark, facts, points):
    days = spark.createDataFrame(DAYS, schemas.TIME_POINTS)
    names = spark.createDataFrame(NAMED, schemas.VAR_TYPES)
    got = queries.grid_map(facts, days, points, names, 2009, 12, (-1.5, 33.0, -2.0, 33.5), "soil")
    expected = [(-2.0, 33.0), (-1.5, 33.0), (-1.5, 33.5)]
    assert [tuple(r) for r in got.collect()] == [(la, lo, soil(1, la, lo)) for la, lo in expected]
    with pytest.raises(flt.EmptyBox):
        queries.grid_map(facts, days, points, names, 2009, 12, (9.0, 33.0, 8.0, 34.0), "soil")


def test_month_ranges_cross_the_new_year(spark):
    days = spark.createDataFrame(DAYS, schemas.TIME_POINTS)
    ranges = {((2009, 12), (2010, 6)): [2, 3], ((2009, 11), None): [1], ((2010, 2), (2011, 1)): []}
    for (start, end), expected in ranges.items():
        assert sorted(r.id for r in flt.filter_month_range(days, start, end).collect()) == expected


def test_regional_map_shows_only_its_level(spark):
    codes = {"XA": 1.0, "XA7": 2.0, "XA70": 3.0, "XB70": None, "XA701": 5.0}
    rows = [("f", STAMPS[0], code, value, None) for code, value in codes.items()]
    facts = fx.region_facts(fx.region_candidates(spark.createDataFrame(rows, schemas.INPUTS["region_cube"])))
    days = spark.createDataFrame(DAYS, schemas.TIME_POINTS)
    names = spark.createDataFrame([(1, "R0", "1", None)], schemas.VAR_TYPES)
    levels = {"NUTS0": {"XA": 1.0}, "NUTS2": {"XA70": 3.0}, "NUTS3": {"XA701": 5.0}}
    for level, expected in levels.items():
        assert dict(map(tuple, queries.region_map(facts, days, names, 2009, 11, "R0", level).collect())) == expected


def test_points_on_the_edge_of_a_triangle_belong_to_it(spark, points):
    corners = [(33.0, -2.5), (33.5, -2.5), (33.0, -1.5), (33.0, -2.5)]
    shape = [[[{"x": x, "y": y} for x, y in corners]]]
    region = spark.createDataFrame([("XA", shape)], f"nuts_id string, geometry {schemas.MULTIPOLYGON.simpleString()}")
    # the slanted side passes west of the cells at 33.5 but through the south-east corner
    assert [r.id for r in spatial.points_in_regions(points, region).collect()] == [1, 2, 3, 5]


def test_months_take_the_latest_year_that_has_begun(spark):
    years = [(2003, 7.0), (2004, float("nan")), (2006, 9.0)]
    rows = [("f", dt.datetime(y, 1, 1), 1.0, 2.0, v) for y, v in years]
    yearly = spark.createDataFrame(rows, "src_file string, time timestamp_ntz, latitude double, longitude double, people double")
    found = [r.value for r in temporal.yearly_to_monthly(yearly, "people").orderBy("month").collect()]
    assert found == [7.0] * 12 + [None] * 24 + [9.0] * 12
