"""Place-level attachments: population and density, nearest county, state codes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import rnd, state_fips, strip_ws, to_double
from ..functions.joins import join_reference

COUNTY = ["county_geoid", "county_name", "clat", "clon"]


def repair_place_id(geoid) -> "F.Column":
    """Repair a place id to 7 digits.

    A trailing ``.0`` is removed and a shorter all-digit id is left-padded
    with zeros; otherwise non-digits are removed and the last 7 digits kept.
    """
    g = F.regexp_replace(F.col(geoid) if isinstance(geoid, str) else geoid, r"\.0$", "")
    short_digits = g.rlike(r"^[0-9]{1,6}$")
    digits = F.regexp_replace(g, r"[^0-9]", "")
    return F.when(short_digits, F.lpad(g, 7, "0")).otherwise(
        F.when(F.length(digits) > 7, F.substring(digits, -7, 7)).otherwise(digits)
    )


def clean_population(pop: DataFrame, id_col: str = "geoid", value_col: str = "population") -> DataFrame:
    """One population per repaired place id: its largest non-null value."""
    return (
        pop.select(repair_place_id(id_col).alias("pop_geoid"), to_double(value_col).alias("population"))
        .groupBy("pop_geoid")
        .agg(F.max("population").alias("place_population"))
    )


def attach_place_population(rows: DataFrame, pop: DataFrame, digits: int = 2) -> DataFrame:
    """Left-join place population by geoid and derive density per km².

    Density is rounded to ``digits`` and only defined where land area is
    positive.  Row count is preserved: ids are deduplicated first.
    """
    p = clean_population(pop)
    j = rows.join(p, rows["geoid"] == p["pop_geoid"], "left").drop("pop_geoid")
    density = F.when(
        F.col("land_area_sqkm") > 0, rnd(F.col("place_population") / F.col("land_area_sqkm"), digits)
    )
    return j.withColumn("pop_density_sqkm", density)


def _axis_gaps(low: Column, high: Column, at: Column) -> tuple[Column, Column]:
    """Smallest and largest distance from ``at`` to the interval."""
    return F.greatest(low - at, at - high, F.lit(0.0)), F.greatest(F.abs(low - at), F.abs(high - at))


def near_counties(cells: DataFrame, counties: DataFrame, cell: float) -> DataFrame:
    """Counties that can be the nearest one of some point in a cell: c_state, cx, cy and the county's columns.

    In every cell the county whose largest possible distance is smallest
    sets a bound; counties that are farther away even at their smallest
    possible distance are left out.
    """
    south, west = F.col("cy") * cell, F.col("cx") * cell
    near_x, far_x = _axis_gaps(west, west + cell, F.col("clon"))
    near_y, far_y = _axis_gaps(south, south + cell, F.col("clat"))
    # The cosine of the mean latitude is smallest at one end of the cell and largest at the latitude nearest to the equator.
    low, high = (south + F.col("clat")) / 2, (south + cell + F.col("clat")) / 2
    narrow = F.greatest(F.least(F.cos(F.radians(low)), F.cos(F.radians(high))), F.lit(0.0))
    wide = F.cos(F.radians(F.greatest(low, -high, F.lit(0.0))))
    nearest, farthest = F.pow(near_x * narrow, 2) + F.pow(near_y, 2), F.pow(far_x * wide, 2) + F.pow(far_y, 2)
    pairs = join_reference(cells, counties, "state", "c_state", F.struct("cx", "cy")).select("c_state", "cx", "cy", *COUNTY, nearest.alias("nearest"), farthest.alias("farthest"))
    bound = F.min("farthest").over(Window.partitionBy("c_state", "cx", "cy"))
    # The margin covers the rounding of both distances.
    return pairs.withColumn("bound", bound).filter(F.col("nearest") <= F.col("bound") * (1 + 1e-9) + 1e-12).drop("nearest", "farthest", "bound")


def nearest_county(rows: DataFrame, counties: DataFrame, cell: float = 0.25) -> DataFrame:
    """Nearest county centroid within the row's state.

    Squared distance is (dlon * cos(mean latitude))^2 + dlat^2 in degrees,
    with no antimeridian wrap or distance cap; equal distances go to the
    smallest geoid.  Counties are compared with the occupied cells of a grid
    of ``cell`` degrees, whose number does not grow with the rows; points
    then meet only the few counties that can be nearest within their cell.
    """
    cty = counties.select(
        F.upper(strip_ws("usps")).alias("c_state"),
        F.when(F.length("geoid") < 5, F.lpad("geoid", 5, "0")).otherwise(F.col("geoid")).alias("county_geoid"),
        F.col("name").alias("county_name"),
        F.col("intptlat").cast("double").alias("clat"),
        F.col("intptlong").cast("double").alias("clon"),
    ).filter(F.col("clat").isNotNull() & F.col("clon").isNotNull())
    points = rows.select("state", "lat", "lon").filter(
        F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("state").isNotNull()
    ).distinct().withColumns({"cx": F.floor(F.col("lon") / cell), "cy": F.floor(F.col("lat") / cell)})
    near = near_counties(points.select("state", "cx", "cy").distinct(), cty, cell).withColumnsRenamed({"cx": "nx", "cy": "ny"})
    pairs = points.join(near, (F.col("state") == F.col("c_state")) & (F.col("cx") == F.col("nx")) & (F.col("cy") == F.col("ny")))
    dx = (F.col("clon") - F.col("lon")) * F.cos(F.radians((F.col("lat") + F.col("clat")) / 2))
    dy = F.col("clat") - F.col("lat")
    d2 = dx * dx + dy * dy
    best = pairs.groupBy("state", "lat", "lon").agg(
        F.min_by(F.struct("county_geoid", "county_name"), F.struct(d2.alias("d2"), F.col("county_geoid").alias("g"))).alias("c")
    ).select(
        F.col("state").alias("p_state"), F.col("lat").alias("p_lat"), F.col("lon").alias("p_lon"),
        F.col("c.county_geoid").alias("county_geoid"), F.col("c.county_name").alias("county_name"),
    )
    cond = (
        (rows["state"] == best["p_state"]) & (rows["lat"] == best["p_lat"]) & (rows["lon"] == best["p_lon"])
    )
    return rows.join(best, cond, "left").drop("p_state", "p_lat", "p_lon")


def attach_state_fips(rows: DataFrame, state_col: str = "state") -> DataFrame:
    """Two-digit state code of the row's postal state (null when unknown)."""
    return rows.withColumn("state_geoid", state_fips(state_col))
