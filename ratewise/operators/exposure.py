"""Flood and soil exposure of a locality's area instead of its central point.

A locality's area is a disc around its point, as large as its land area.
Shares of the disc are measured on points spread evenly over it in a
spiral, each standing for the same area.  Only discs that meet a polygon or
a raster tile get such points.  Localities with the same place share one
disc, which is measured once.

Degrees are planar, with longitudes scaled by the cosine of the centre's
latitude.  Shares are within 0.01 of the exact ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import flood_rank
from .covariates import raster_sample

KM_PER_DEGREE = 111.32
#: Points per disc, and the least number of them per raster cell.
POINTS, POINTS_PER_CELL = 4096, 8
HIGH_HAZARD = 4
DISC = ["lat", "lon", "land_area_sqkm"]
_TURN = math.pi * (3 - math.sqrt(5))
#: Edges that are compared with all points of a disc at once.
_EDGES = 256


def discs(localities: DataFrame) -> DataFrame:
    """Distinct discs with their half height and half width in degrees."""
    known = localities.select(*DISC).filter("lat IS NOT NULL AND lon IS NOT NULL AND land_area_sqkm > 0").distinct()
    high = F.sqrt(F.col("land_area_sqkm") / math.pi) / KM_PER_DEGREE
    return known.withColumn("high", high).withColumn("wide", F.col("high") / F.cos(F.radians("lat")))


def _steps(low: Column, high: Column, grid: float) -> Column:
    return F.sequence(F.floor(low / grid), F.floor(high / grid))


def _meeting(areas: DataFrame, boxes: DataFrame, grid: float) -> DataFrame:
    """Pairs of discs and boxes (x0, x1, y0, y1) whose bounds overlap, each pair once."""
    a = areas.withColumns({"ax0": F.col("lon") - F.col("wide"), "ax1": F.col("lon") + F.col("wide"),
                           "ay0": F.col("lat") - F.col("high"), "ay1": F.col("lat") + F.col("high")})
    a = a.select("*", F.explode(_steps(F.col("ax0"), F.col("ax1"), grid)).alias("gx")).select("*", F.explode(_steps(F.col("ay0"), F.col("ay1"), grid)).alias("gy"))
    b = boxes.select("*", F.explode(_steps(F.col("x0"), F.col("x1"), grid)).alias("gx")).select("*", F.explode(_steps(F.col("y0"), F.col("y1"), grid)).alias("gy"))
    # Overlapping bounds share several cells; the one at the lower left corner of the overlap counts.
    corner = (F.col("gx") == F.floor(F.greatest("ax0", "x0") / grid)) & (F.col("gy") == F.floor(F.greatest("ay0", "y0") / grid))
    overlap = (F.col("ax0") <= F.col("x1")) & (F.col("x0") <= F.col("ax1")) & (F.col("ay0") <= F.col("y1")) & (F.col("y0") <= F.col("ay1"))
    return a.join(b, ["gx", "gy"]).filter(corner & overlap).drop("gx", "gy", "ax0", "ax1", "ay0", "ay1", "x0", "x1", "y0", "y1")


def _spiral(number: int) -> tuple[np.ndarray, np.ndarray]:
    """Points spread evenly over the unit disc."""
    i = np.arange(number)
    distance, angle = np.sqrt((i + 0.5) / number), i * _TURN
    return distance * np.cos(angle), distance * np.sin(angle)


def inside(x: np.ndarray, y: np.ndarray, xs: list[np.ndarray], ys: list[np.ndarray]) -> np.ndarray:
    """Even-odd rule over all rings, given as the coordinates of their corners."""
    crossed = np.zeros(len(x), np.int64)
    for rx, ry in zip(xs, ys):
        if len(rx) < 3:
            continue
        corners = np.stack([rx, ry, np.roll(rx, -1), np.roll(ry, -1)]).astype(float)
        for i in range(0, len(rx), _EDGES):
            ax, ay, bx, by = corners[:, i : i + _EDGES, None]
            straddles = (ay > y) != (by > y)
            with np.errstate(divide="ignore", invalid="ignore"):
                at = ax + (y - ay) * (bx - ax) / (by - ay)
            crossed += (straddles & (x < at)).sum(axis=0)
    return crossed % 2 == 1


def _covered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Numbers of the disc's points inside each polygon."""
    px, py = _spiral(POINTS)
    for rows in batches:
        points = [np.flatnonzero(inside(r.lon + r.wide * px, r.lat + r.high * py, r.xs, r.ys)).astype(np.int32) for r in rows.itertuples()]
        yield rows[[*DISC, "polygon_id", "hazard"]].assign(points=points)


def high_hazard_shares(areas: DataFrame, polygons: DataFrame, grid: float = 0.1) -> DataFrame:
    """Share of each disc in high flood hazard; where polygons overlap, the smallest id decides.

    Discs that meet no polygon are left out.
    """
    shapes = polygons.select(
        "polygon_id", (flood_rank(F.col("fld_zone"), F.col("zone_subty")) >= HIGH_HAZARD).alias("hazard"),
        F.transform("rings", lambda r: F.transform(r, lambda p: p["x"])).alias("xs"), F.transform("rings", lambda r: F.transform(r, lambda p: p["y"])).alias("ys"))
    x, y = F.flatten("xs"), F.flatten("ys")
    boxes = shapes.select("polygon_id", F.array_min(x).alias("x0"), F.array_max(x).alias("x1"), F.array_min(y).alias("y0"), F.array_max(y).alias("y1"))
    pairs = _meeting(areas, boxes, grid).join(shapes, "polygon_id")
    covered = pairs.select(*DISC, "high", "wide", "polygon_id", "hazard", "xs", "ys").mapInPandas(
        _covered, "lat double, lon double, land_area_sqkm double, polygon_id long, hazard boolean, points array<int>")
    decided = covered.select(*DISC, "polygon_id", "hazard", F.explode("points").alias("point")).groupBy(*DISC, "point").agg(F.min_by("hazard", "polygon_id").alias("hazard"))
    return decided.groupBy(*DISC).agg((F.count_if("hazard") / POINTS).alias("high_hazard_share"))


def drainage_shares(areas: DataFrame, tiles: DataFrame, units: DataFrame, grid: float = 0.5) -> DataFrame:
    """Share of each disc with a known map unit, and on each drainage class.

    Discs that meet no tile are left out.  Discs of many raster cells get
    more points, so that every cell counts.
    """
    boxes = tiles.select("cell_size", F.col("left").alias("x0"), F.col("right").alias("x1"), F.col("bottom").alias("y0"), F.col("top").alias("y1"))
    cells = F.pi() * F.col("high") * F.col("wide") / F.pow("cell", F.lit(2))
    met = _meeting(areas, boxes, grid).groupBy(*DISC, "high", "wide").agg(F.min("cell_size").alias("cell"))
    sized = met.withColumn("n", F.greatest(F.lit(POINTS), F.ceil(cells * POINTS_PER_CELL)).cast("int"))
    spread = sized.select("*", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("i"))
    distance, angle = F.sqrt((F.col("i") + 0.5) / F.col("n")), F.col("i") * _TURN
    points = spread.select(F.struct(*DISC).alias("disc"), "n", (F.col("lat") + F.col("high") * distance * F.sin(angle)).alias("lat"),
                           (F.col("lon") + F.col("wide") * distance * F.cos(angle)).alias("lon"))
    by_unit = raster_sample(points, tiles).filter("mukey IS NOT NULL").groupBy("disc", "n", "mukey").agg(F.count("*").alias("found"))
    classes = units.select(F.col("mukey").cast("string").alias("mukey"), F.col("drclassdcd").alias("drainage"))
    by_class = by_unit.join(classes, "mukey", "left").groupBy("disc", "drainage").agg((F.sum("found") / F.first("n")).alias("share"))
    entries = F.collect_list(F.when(F.col("drainage").isNotNull(), F.struct("drainage", "share")))
    return by_class.groupBy("disc").agg(F.sum("share").alias("soil_known_share"), F.map_from_entries(entries).alias("drainage_shares")).select(
        "disc.*", "soil_known_share", "drainage_shares")


def areal_exposure(localities: DataFrame, polygons: DataFrame, tiles: DataFrame, units: DataFrame) -> DataFrame:
    """Localities with a point and a land area, with the shares of their area.

    Adds high_hazard_share, soil_known_share and drainage_shares; what
    meets no polygon or tile has shares of 0 and no classes.
    """
    areas = discs(localities)
    rows = localities.filter("lat IS NOT NULL AND lon IS NOT NULL AND land_area_sqkm > 0")
    joined = rows.join(high_hazard_shares(areas, polygons), DISC, "left").join(drainage_shares(areas, tiles, units), DISC, "left")
    return joined.fillna(0.0, ["high_hazard_share", "soil_known_share"]).withColumn(
        "drainage_shares", F.coalesce("drainage_shares", F.create_map().cast("map<string,double>")))
