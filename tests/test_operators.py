"""Edge cases of filters, lookups, maps and time axes on small hand-built rows.

Region codes, coordinates and values are made up for these tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridlake.operators import filters as flt
from gridlake.operators import temporal
from gridlake.operators.facts import cube_to_long
from gridlake.plans import queries

NAN = float("nan")
INF = float("inf")


def _points(spark):
    rows = [(i + 1, lat, lon) for i, (lat, lon) in enumerate([(a, b) for a in (40.0, 45.0, 50.0) for b in (0.0, 5.0, 10.0)])]
    return spark.createDataFrame(rows, "id long, latitude double, longitude double")


def _days(spark, dates):
    rows = [(i + 1, d, d.year, d.month, d.day) for i, d in enumerate(sorted(dates))]
    return spark.createDataFrame(rows, "id int, obs_date date, year int, month int, day int")


def _vars(spark, names=("t2m", "R0")):
    return spark.createDataFrame([(i + 1, n, "u", None) for i, n in enumerate(names)], "id int, name string, unit string, description string")


def test_bbox_edges_are_inclusive_and_reversed_box_is_empty(spark):
    pts = _points(spark)
    inside = {r["id"] for r in flt.filter_bbox(pts, (45.0, 0.0, 40.0, 5.0)).collect()}
    assert inside == {1, 2, 4, 5}
    assert flt.filter_bbox(pts, (40.0, 5.0, 45.0, 0.0)).count() == 0  # south > north, west > east
    assert flt.filter_bbox(pts, None).count() == 9


def test_month_range_bounds(spark):
    days = _days(spark, [dt.date(2016, 11, 1), dt.date(2016, 11, 15), dt.date(2016, 12, 1), dt.date(2017, 2, 28), dt.date(2017, 3, 1)])
    got = [r["obs_date"] for r in flt.filter_month_range(days, (2016, 11), (2017, 2)).orderBy("obs_date").collect()]
    assert got == [dt.date(2016, 11, 1), dt.date(2016, 11, 15), dt.date(2016, 12, 1), dt.date(2017, 2, 28)]
    assert flt.filter_month_range(days, (2016, 12)).count() == 1
    assert flt.filter_month_range(days, (2017, 2), (2016, 11)).count() == 0


def test_variables_filter_none_empty_and_case(spark):
    v = _vars(spark)
    assert flt.filter_variables(v, None).count() == 2
    assert flt.filter_variables(v, []).count() == 0
    assert [r["name"] for r in flt.filter_variables(v, ["r0", "R0", "ndvi"]).collect()] == ["R0"]


def test_region_level_uses_code_length(spark):
    df = spark.createDataFrame([("DE", 0), ("DE1", 3), ("DE11", 2), ("DE111", 3)], "nuts_id string, levl_code int")
    assert [r["nuts_id"] for r in flt.filter_region_level(df, "NUTS1").collect()] == ["DE1"]
    with pytest.raises(ValueError):
        flt.filter_region_level(df, "NUTS4")


def test_resolve_variable_defaults_to_t2m(spark):
    req = spark.createDataFrame([(1, None), (2, ""), (3, "R0"), (4, "r0"), (5, "T2M")], "request_id long, var_name string")
    got = dict((r["request_id"], r["var_id"]) for r in flt.resolve_variable(req, _vars(spark)).collect())
    assert got == {1: 1, 2: 1, 3: 2, 4: None, 5: None}


def test_missing_cells_keep_zero_and_infinities(spark):
    cube = spark.createDataFrame([(0.0,), (INF,), (-INF,), (NAN,), (None,), (1.5,)], "tp double")
    got = sorted(r["tp"] for r in flt.drop_missing_cells(cube, "tp").collect())
    assert got == [-INF, 0.0, 1.5, INF]


def test_cube_to_long_keeps_missing_as_null(spark):
    cube = spark.createDataFrame([("f", 1.0, NAN, 2.0), ("f", 1.0, NAN, 2.0)], "src_file string, latitude double, t2m double, tp double")
    long = cube_to_long(cube, {"t2m": "t2m", "tp": "tp"}, ["src_file", "latitude"]).collect()
    assert len(long) == 4  # repeats stay repeats
    assert sorted((r["var_name"], r["value"]) for r in long) == [("t2m", None), ("t2m", None), ("tp", 2.0), ("tp", 2.0)]


def _facts(spark, rows):
    return spark.createDataFrame(rows, "var_name string, ym int, obs_date date, latitude double, longitude double, value double")


def test_grid_map_errors_in_order_and_sorted_rows(spark):
    d = dt.date(2017, 6, 1)
    facts = _facts(spark, [("t2m", 201706, d, 45.0, 5.0, 3.0), ("t2m", 201706, d, 40.0, 5.0, 1.0), ("t2m", 201706, d, 45.0, 0.0, 2.0), ("tp", 201706, d, 40.0, 0.0, 9.0)])
    days = _days(spark, [dt.date(2017, 6, 15), d])
    pts, v = _points(spark), _vars(spark)
    rows = queries.grid_map(facts, days, pts, v, 2017, 6, (45.0, 0.0, 40.0, 5.0), None).collect()
    assert [tuple(r) for r in rows] == [(40.0, 5.0, 1.0), (45.0, 0.0, 2.0), (45.0, 5.0, 3.0)]
    # unknown month wins over an empty box and an unknown variable
    with pytest.raises(flt.UnknownMonth):
        queries.grid_map(facts, days, pts, v, 2017, 7, (1.0, 1.0, 0.0, 2.0), "nope")
    with pytest.raises(flt.EmptyBox):
        queries.grid_map(facts, days, pts, v, 2017, 6, (1.0, 1.0, 0.0, 2.0), "nope")
    with pytest.raises(flt.UnknownVariable):
        queries.grid_map(facts, days, pts, v, 2017, 6, None, "nope")
    # a known variable without facts gives an empty map, not an error
    assert queries.grid_map(facts, days, pts, v, 2017, 6, None, "R0").count() == 0


def test_region_map_keeps_each_regions_own_value(spark):
    d = dt.date(2017, 8, 1)
    facts = spark.createDataFrame(
        [("R0", 201708, d, c, v) for c, v in [("DE", 1.0), ("DE1", 2.0), ("DE11", 3.0), ("DE12", 4.0)]],
        "var_name string, ym int, obs_date date, nuts_id string, value double",
    )
    days, v = _days(spark, [d]), _vars(spark)
    got = dict(tuple(r) for r in queries.region_map(facts, days, v, 2017, 8, "R0", "NUTS2").collect())
    assert got == {"DE11": 3.0, "DE12": 4.0}
    with pytest.raises(ValueError):
        queries.region_map(facts, days, v, 2017, 8, "R0", "NUTS9")
    with pytest.raises(flt.NoFacts):
        queries.region_map(facts, days, v, 2017, 8, "t2m", "NUTS2")
    with pytest.raises(flt.NoFacts):
        queries.region_map(facts.where("nuts_id != 'DE111'"), days, v, 2017, 8, "R0", "NUTS3")


def test_grid_lookup_forces_day_one_and_answers_repeats(spark):
    facts = _facts(spark, [("t2m", 201706, dt.date(2017, 6, 1), 45.0, 5.0, 3.0), ("t2m", 201706, dt.date(2017, 6, 15), 45.0, 5.0, 7.0)])
    req = spark.createDataFrame(
        [(1, "t2m", 45.0, 5.0, None, 2017, 6, 15), (2, "t2m", 45.0, 5.0, None, 2017, 6, 15), (3, None, 45.0, 5.0, None, 2017, 6, 1),
         (4, "t2m", 45.0000001, 5.0, None, 2017, 6, 1), (5, "t2m", None, None, "DE1", 2017, 6, 1)],
        "request_id long, var_name string, latitude double, longitude double, nuts_id string, year int, month int, day int",
    )
    got = {r["request_id"]: (r["value"], r["found"]) for r in queries.grid_value_lookup(req, facts).collect()}
    assert got == {1: (3.0, True), 2: (3.0, True), 3: (None, False), 4: (None, False)}


def test_month_spine_includes_gap_years(spark):
    yearly = spark.createDataFrame([(dt.datetime(2015, 1, 1, 12),), (dt.datetime(2018, 1, 1, 12),)], "time timestamp_ntz")
    got = [r["month_start"] for r in temporal.month_spine(yearly).orderBy("month_start").collect()]
    assert len(got) == 48 and got[0] == dt.date(2015, 1, 1) and got[-1] == dt.date(2018, 12, 1)


def test_yearly_to_monthly_copies_latest_slice_and_keeps_gaps_missing(spark):
    rows = []
    for year, vals in [(2015, [1.0, 2.0, 3.0]), (2017, [10.0, NAN, 30.0])]:
        for i, v in enumerate(vals):
            rows.append(("f%d" % year, dt.datetime(year, 1, 1, 12), 40.0 + i, 0.0, v))
    rows.append(("a-older", dt.datetime(2017, 1, 1, 12), 40.0, 0.0, 99.0))  # loses to the greater src_file
    cube = spark.createDataFrame(rows, "src_file string, time timestamp_ntz, latitude double, longitude double, total_population double")
    out = temporal.yearly_to_monthly(cube, "total_population")
    got = {(r["month"], r["latitude"]): r["value"] for r in out.collect()}
    assert len(got) == 36 * 3  # 2015-01 .. 2017-12, three cells
    assert got[(dt.date(2016, 7, 1), 41.0)] == 2.0  # 2016 is absent: inherits 2015
    assert got[(dt.date(2017, 3, 1), 41.0)] is None  # NaN in the 2017 slice stays missing
    assert got[(dt.date(2017, 12, 1), 40.0)] == 10.0
    assert got[(dt.date(2015, 1, 1), 42.0)] == 3.0


def test_union_time_axes_keeps_time_of_day(spark):
    a = spark.createDataFrame([(dt.datetime(2016, 1, 1),), (dt.datetime(2016, 1, 1, 12),)], "time timestamp_ntz")
    y = spark.createDataFrame([(dt.datetime(2016, 1, 1, 12),)], "time timestamp_ntz")
    got = temporal.union_time_axes([(a, False), (y, True)]).orderBy("position").collect()
    assert [r["position"] for r in got] == list(range(13))
    assert got[0]["time"] == dt.datetime(2016, 1, 1) and got[1]["time"] == dt.datetime(2016, 1, 1, 12)


def test_request_series_ignores_requested_date(spark):
    facts = _facts(spark, [("t2m", 201601, dt.date(2016, 1, 1), 45.0, 5.0, 3.0), ("t2m", 201602, dt.date(2016, 2, 1), 45.0, 5.0, 4.0)])
    req = spark.createDataFrame([(1, "t2m", 45.0, 5.0, None, 2020, 1, 9), (2, "zz", 45.0, 5.0, None, 2016, 1, 1)],
                                "request_id long, var_name string, latitude double, longitude double, nuts_id string, year int, month int, day int")
    out = queries.request_series(req, facts, _vars(spark), dt.date(2016, 1, 1), dt.date(2016, 3, 1)).collect()
    got = sorted((r["request_id"], r["month"], r["value"]) for r in out)
    assert got == [(1, dt.date(2016, 1, 1), 3.0), (1, dt.date(2016, 2, 1), 4.0), (1, dt.date(2016, 3, 1), None)]


def test_point_text_is_plain_decimal(spark):
    from gridlake.functions.geo import point_ewkt

    df = spark.createDataFrame([(1e-7, 45.0), (-25.0, 0.0001), (12345678.5, -0.5)], "lon double, lat double")
    got = [r[0] for r in df.select(point_ewkt(F.col("lon"), F.col("lat"))).collect()]
    assert got == ["SRID=4326;POINT(0.0000001 45.0)", "SRID=4326;POINT(-25.0 0.0001)", "SRID=4326;POINT(12345678.5 -0.5)"]


def test_time_parts_rejects_text_and_numbers(spark):
    from gridlake.functions.timeparts import time_parts

    ts = spark.createDataFrame([(dt.datetime(2019, 1, 1, 12, 30, 15),)], "time timestamp_ntz")
    assert tuple(time_parts(ts).first())[1:] == (2019, 1, 1, 12, 30, 15)
    for bad in ("time string", "time long"):
        df = spark.createDataFrame([("2019-01-01",) if "string" in bad else (1,)], bad)
        with pytest.raises(ValueError):
            time_parts(df)
