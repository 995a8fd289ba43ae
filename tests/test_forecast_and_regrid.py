"""Forecasts on held-out years, and interpolation against a plain version."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from bisect import bisect_left, bisect_right

import pytest

from gridlake import schemas
from gridlake.operators import forecast, regrid
from gridlake.plans import jobs

INF = float("inf")


def axes(spark, latitudes, longitudes):
    def axis(at, column, position):
        return spark.createDataFrame([(float(x), i) for i, x in enumerate(at)], f"{column} double, {position} int")

    return axis(latitudes, "latitude", "lat_pos"), axis(longitudes, "longitude", "lon_pos")


def plain_regrid(facts: list[tuple], latitudes, longitudes) -> dict[tuple, float]:
    values = {(f[0], f[2], f[3], f[4]): f[5] for f in facts if abs(f[5]) < INF}
    found = {}
    for name, day in {key[:2] for key in values}:
        lines = [sorted({key[i] for key in values if key[0] == name}) for i in (2, 3)]
        for target in itertools.product(latitudes, longitudes):
            ends = []
            for at, line in zip(target, lines):
                low, high = bisect_right(line, at) - 1, bisect_left(line, at)
                if low < 0 or high == len(line):
                    break
                part = (at - line[low]) / (line[high] - line[low]) if low != high else 0.0
                ends.append([(line[low], 1 - part)] + ([(line[high], part)] if low != high else []))
            else:
                corners = [(values.get((name, day, a, b)), u * v) for (a, u), (b, v) in itertools.product(*ends)]
                if all(value is not None for value, _ in corners):
                    found[(name, day, *target)] = sum(value * weight for value, weight in corners)
    return found


def told(df) -> dict[tuple, float]:
    rows = df.collect()
    found = {(r.var_name, r.obs_date, r.latitude, r.longitude): r.value for r in rows}
    assert len(found) == len(rows) and all(r.ym == r.obs_date.year * 100 + r.obs_date.month for r in rows)
    return found


def test_interpolation_equals_a_plain_version(spark):
    dice = random.Random(5)
    days = [dt.date(2018, 3, 1), dt.date(2018, 4, 15)]
    grids = {"dew": ([-2.0, 0.0, 3.0], [-1.5, 0.5, 1.0, 9.0]), "ice": ([0.25], [0.0, 4.0])}
    facts = [
        (name, day.year * 100 + day.month, day, a, b, dice.choice([dice.uniform(-9, 9), 0.0, INF]) if dice.random() < 0.3 else dice.uniform(-9, 9))
        for name, (lats, lons) in grids.items() for day in days for a in lats for b in lons if dice.random() < 0.9
    ]
    latitudes, longitudes = [-2.5, -2.0, -1.0, 0.0, 0.25, 2.9, 3.0], [-1.5, 0.0, 0.75, 1.0, 8.0, 9.5]
    df = spark.createDataFrame(facts, schemas.GRID_VALUES)
    found = told(regrid.regrid(df, *axes(spark, latitudes, longitudes)))
    assert found and found == pytest.approx(plain_regrid(facts, latitudes, longitudes))
    on_points = {(f[0], f[2], f[3], f[4]): f[5] for f in facts}
    assert all(value == on_points[key] for key, value in found.items() if key in on_points)
    assert regrid.regrid(df.where("false"), *axes(spark, latitudes, longitudes)).count() == 0


def test_delivered_files_are_regridded_whole(spark, sf_small):
    raw = jobs.RawInputs(spark, sf_small)
    facts = jobs.load_declared_files_job(spark, sf_small).where("var_name in ('t2m', 'tp', 'R0')").collect()
    latitudes = [r.latitude for r in raw.lat_axis.collect()]
    longitudes = [r.longitude for r in raw.lon_axis.collect()]
    found = told(jobs.regrid_declared_files_job(spark, sf_small))
    assert found == pytest.approx(plain_regrid(list(map(tuple, facts)), latitudes, longitudes))


def season(year: int, month: int, latitude: float, longitude: float) -> float:
    """Made-up R0 with a season, a lasting difference between cells and chance."""
    chance = random.Random(f"{year} {month} {latitude} {longitude}").gauss(0, 0.3)
    return max(0.0, 2 - abs(month - 7) / 3 - latitude / 50 + (longitude % 3) / 4 + chance)


def facts_of(spark, years, change=lambda year, value: value):
    rows = [
        ("R0", y * 100 + m, dt.date(y, m, 1), float(a), float(b), change(y, season(y, m, a, b)))
        for y in years for m in range(1, 13) for a in range(0, 10, 2) for b in range(9) if (a, b, m) != (0, 0, 7)
    ]
    return spark.createDataFrame(rows, schemas.GRID_VALUES)


def test_forecasts_beat_the_year_before_and_see_no_later_values(spark):
    grid = axes(spark, range(0, 10, 2), range(9))

    def run(change=lambda year, value: value):
        facts = facts_of(spark, range(2015, 2020), change)
        return {(r.kind, r.ym, r.grid_id): r for r in forecast.forecast_r0(forecast.cell_records(facts, *grid), 2020).collect()}

    found = run()
    assert len(found) == 2 * 12 * 45 and all(0 <= r.estimate < INF for r in found.values())
    errors, repeated = [], []
    for (kind, ym, grid_id), r in found.items():
        a, b = divmod(grid_id - 1, 9)
        assert (r.actual is None) == (kind == "forecast" or (a, b, ym % 100) == (0, 0, 7))
        if r.actual is not None:
            errors.append(abs(r.actual - r.estimate))
            repeated.append(abs(r.actual - season(2018, ym % 100, 2 * a, b)))
    assert sum(errors) <= 0.8 * sum(repeated)
    changed = run(lambda year, value: value if year < 2019 else INF if value > 1 else 50.0)
    checks = [key for key in found if key[0] == "check"]
    assert all(changed[key].estimate == pytest.approx(found[key].estimate) for key in checks)
    assert any(changed[key].estimate > found[key].estimate + 1 for key in set(found) - set(checks))


def test_a_short_or_missing_record_still_gives_estimates(spark):
    grid = axes(spark, [0.0], [0.0, 1.0])
    one = spark.createDataFrame([("R0", 201801, dt.date(2018, 1, 1), 0.0, 0.0, 2.0)], schemas.GRID_VALUES)
    found = forecast.forecast_r0(forecast.cell_records(one, *grid), 2020).collect()
    assert len(found) == 24 and {(r.grid_id, r.estimate) for r in found} == {(1, 2.0)}
    assert forecast.forecast_r0(forecast.cell_records(one.where("false"), *grid), 2020).count() == 0
