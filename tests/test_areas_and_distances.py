"""Areal exposure, nearest counties and rain ranks against plain recomputations of small tables."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratewise.operators import covariates, exposure, places

TILE = "tile_ord int, left double, bottom double, right double, top double, cell_size double, n_rows int, n_cols int, nodata long, cells array<long>"
UNIT = "mukey string, drclassdcd string"
POLYGON = "polygon_id long, fld_zone string, zone_subty string, rings array<array<struct<x: double, y: double>>>"
LOCALITY = "name string, lat double, lon double, land_area_sqkm double"


def box(x0, y0, x1, y1):
    return [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]


def area_of(radius):
    return math.pi * (radius * 111.32) ** 2


def exact_shares(lat, lon, radius, polygons, tiles, units, side=1500):
    """Shares over a fine square grid of points; polygons here are boxes with at most one box as a hole."""
    u, v = np.meshgrid((np.arange(side) + 0.5) / side * 2 - 1, (np.arange(side) + 0.5) / side * 2 - 1)
    u, v = u[u * u + v * v <= 1], v[u * u + v * v <= 1]
    x, y = lon + u * radius / math.cos(math.radians(lat)), lat + v * radius
    hazard, decided = np.zeros(len(x), bool), np.zeros(len(x), bool)
    for _, zone, _, rings in sorted(polygons):
        within = np.zeros(len(x), bool)
        for ring in rings:
            within ^= (x > ring[0][0]) & (x < ring[2][0]) & (y > ring[0][1]) & (y < ring[2][1])
        hazard |= within & ~decided & (zone == "AE")
        decided |= within
    unit = np.zeros(len(x), np.int64)
    for _, left, bottom, right, top, size, n_rows, n_cols, nodata, cells in sorted(tiles):
        row, col = ((top - y) // size).clip(0, n_rows - 1).astype(int), ((x - left) // size).clip(0, n_cols - 1).astype(int)
        value = np.array(cells)[row * n_cols + col]
        unit = np.where((unit == 0) & (x >= left) & (x <= right) & (y >= bottom) & (y <= top) & (value != nodata), value, unit)
    classes = {}
    for key, name in units:
        if name:
            classes[name] = classes.get(name, 0) + (unit == int(key)).mean()
    return hazard.mean(), (unit > 0).mean(), classes


def test_shares_of_an_area(spark):
    """Discs from a hundredth of a raster cell to hundreds of cells, over overlapping polygons and tiles."""
    rng = random.Random(5)
    def tile(order, left, bottom, size, n):
        return (order, left, bottom, left + n * size, bottom + n * size, size, n, n, 0, [rng.choice([0, 1, 2, 3, 4]) for _ in range(n * n)])
    tiles = [tile(1, -97.1, 29.9, 0.004, 50), tile(2, -97.0, 29.95, 0.01, 20)]
    units = [("1", "Well"), ("2", "Poor"), ("3", None)]
    polygons = [(1, "X", None, [box(-97.0, 29.9, -96.99, 30.1)]), (2, "AE", None, [box(-97.05, 29.97, -96.95, 30.02), box(-97.03, 29.98, -97.01, 30.0)]),
                (3, "AE", None, [box(-96.9, 30.0, -96.8, 30.3)])]
    centres = [(30.0, -97.0, 0.00004), (30.001, -97.0001, 0.003), (30.0, -97.02, 0.02), (29.99, -96.95, 0.15), (40.0, -97.0, 0.1)]
    rows = [(str(i), lat, lon, area_of(r)) for i, (lat, lon, r) in enumerate(centres)] + [("again", 30.0, -97.02, area_of(0.02)), ("no area", 30.0, -97.0, 0.0), ("no point", None, -97.0, 1.0)]
    found = {r["name"]: r for r in exposure.areal_exposure(
        spark.createDataFrame(rows, LOCALITY), spark.createDataFrame(polygons, POLYGON), spark.createDataFrame(tiles, TILE), spark.createDataFrame(units, UNIT)).collect()}
    assert set(found) == {"0", "1", "2", "3", "4", "again"} and found["again"][:3] == found["2"][:3]
    for i, (lat, lon, radius) in enumerate(centres):
        hazard, known, classes = exact_shares(lat, lon, radius, polygons, tiles, units)
        r = found[str(i)]
        assert r["high_hazard_share"] == pytest.approx(hazard, abs=0.01) and r["soil_known_share"] == pytest.approx(known, abs=0.01), i
        for name in set(classes) | set(r["drainage_shares"]):
            assert r["drainage_shares"].get(name, 0) == pytest.approx(classes.get(name, 0), abs=0.01), (i, name)
    assert found["4"]["drainage_shares"] == {}


def test_nearest_county_equals_a_full_search(spark):
    """Two made-up states, one across the equator and one far north, with counties that share centroids."""
    rng = random.Random(3)
    spans = {"AA": (-4, 4, 10, 18), "BB": (62, 71, -160, -140)}
    def points(n):
        return [(s, round(rng.uniform(a, b), 3), round(rng.uniform(c, d), 3)) for s, (a, b, c, d) in spans.items() for _ in range(n)]
    centroids = points(60)
    counties = [(f"{i:05d}", f"C{i}", s, lat, lon) for i, (s, lat, lon) in enumerate(centroids + centroids[:20])]
    rows = points(300) + [("CC", 1.0, 1.0), ("AA", None, 1.0)]
    def nearest(state, lat, lon):
        def distance(c):
            return ((c[4] - lon) * math.cos(math.radians((lat + c[3]) / 2))) ** 2 + (c[3] - lat) ** 2
        return min(((distance(c), c[0]) for c in counties if c[2] == state and lat is not None), default=(0, None))[1]
    table = spark.createDataFrame(counties, "geoid string, name string, usps string, intptlat double, intptlong double")
    for cell in (0.25, 3.0):
        found = places.nearest_county(spark.createDataFrame(rows, "state string, lat double, lon double"), table, cell).collect()
        assert len(found) == len(rows) and all(r["county_geoid"] == nearest(r["state"], r["lat"], r["lon"]) for r in found)
    cells = spark.createDataFrame([("AA", 50, 2)], "state string, cx long, cy long")
    named = table.select(F.col("usps").alias("c_state"), F.col("geoid").alias("county_geoid"), F.col("name").alias("county_name"), F.col("intptlat").alias("clat"), F.col("intptlong").alias("clon"))
    assert 1 <= places.near_counties(cells, named, 0.25).count() < 15


def test_rain_ranks(spark):
    """Sums over two days are 1, 3, 2, 4 and 5 at the first point; January 4 has no data but follows a day that has."""
    def day(n):
        return dt.date(2023, 12, 30) + dt.timedelta(days=n)
    rain = [(30.0, -97.0, day(n), mm) for n, mm in enumerate([1.0, 2.0, 0.0, 4.0, 1.0])] + [(31.0, -97.0, day(1), 99.0)]
    jobs = [(1, 30.00001, -97.0, day(1)), (2, 30.0, -97.0, day(5)), (3, 30.0, -97.0, day(4)), (4, 30.0, -97.0, day(4)), (5, 30.0, -97.0, day(9)),
            (6, 31.0, -97.0, day(1)), (7, 32.0, -97.0, day(1)), (8, 30.0, -97.0, None), (9, None, None, day(1))]
    daily = spark.createDataFrame(rain, "lat double, lon double, day date, prcp double")
    dated = spark.createDataFrame(jobs, "entry_id long, lat double, lon double, job_day date")
    found = {r["entry_id"]: (r["precip_1d_sum_mm"], r["n_days"], r["rain_rank"]) for r in covariates.rain_rank(dated, daily, lag=1).collect()}
    assert found == {1: (3.0, 5, 0.6), 2: (1.0, 5, 0.2), 3: (5.0, 5, 1.0), 4: (5.0, 5, 1.0), 6: (99.0, 1, 1.0)}
    year = {r["entry_id"]: (r["precip_jobday_mm"], r["precip_365d_sum_mm"]) for r in covariates.trailing_precip(dated, daily, lag=365).collect()}
    assert year == {1: (2.0, 3.0), 2: (None, 8.0), 3: (1.0, 8.0), 4: (1.0, 8.0), 5: (None, 8.0), 6: (99.0, 99.0), 7: (None, None), 8: (None, None), 9: (None, None)}
