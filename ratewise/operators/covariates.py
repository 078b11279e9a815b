"""Point covariates: landed service responses, spatial joins and dated precipitation.

Every lookup is keyed by a rounded coordinate so each distinct point is
parsed or joined once and then joined back to the localities.  Landed
response bodies are parsed with ``from_json`` and higher-order array
functions on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import flood_rank, is_json, rnd, rounded_coordinate, to_double

JSON_SOURCES = ("flood", "soil")
#: Raster cells that are stored and read together.
RASTER_BLOCK = 1024


def usable_responses(responses: DataFrame, source: str) -> DataFrame:
    """Per request_key of ``source``: the key and its latest usable response.

    Usable: null error, a body, and for JSON sources a body that parses
    as JSON (a truncated body does not).  Keys with no usable response
    keep a row with a null ``body``.
    """
    r = responses.filter(F.col("source") == source)
    ok = F.col("error").isNull() & F.col("body").isNotNull()
    if source in JSON_SOURCES:
        ok = ok & is_json("body")
    order = F.struct(F.col("fetched_at"), F.col("response_id"))
    return r.groupBy("request_key").agg(
        F.max_by(F.when(ok, F.col("body")), F.when(ok, order)).alias("body")
    )


def _key_lat_lon(key_col: str = "request_key"):
    point = F.split(F.split(F.col(key_col), r"\|").getItem(0), ",")
    return to_double(point.getItem(0)).alias("lat"), to_double(point.getItem(1)).alias("lon")


def parse_flood_responses(responses: DataFrame) -> DataFrame:
    """Zone, subtype, hazard-area flag and rank of the first flood feature per key."""
    u = usable_responses(responses, "flood")
    schema = "struct<features: array<struct<attributes: struct<FLD_ZONE: string, ZONE_SUBTY: string, SFHA_TF: string>>>>"
    first = F.try_element_at(F.from_json("body", schema)["features"], F.lit(1))["attributes"]
    zone, sub, flag = first["FLD_ZONE"], first["ZONE_SUBTY"], first["SFHA_TF"]
    return u.select(
        "request_key", *_key_lat_lon(),
        zone.alias("fld_zone"), sub.alias("fld_zone_subty"), flag.alias("sfha_tf"),
        F.when(F.col("body").isNotNull(), flood_rank(zone, sub)).alias("flood_risk_ord"),
    )


def parse_soil_responses(responses: DataFrame, digits: int = 2) -> DataFrame:
    """Per key: component count, dominant drainage and depth, weighted mean depth.

    Rows arrive largest component first as (key, percent, drainage,
    depth).  A blank percent counts 0 and a blank depth is null; any
    other non-numeric percent or depth voids the whole point.
    """
    u = usable_responses(responses, "soil")
    table = F.from_json("body", "struct<Table: array<array<string>>>")["Table"]
    def component(row):
        pct, drainage, depth = F.get(row, 1), F.get(row, 2), F.get(row, 3)
        blank_pct = pct.isNull() | (pct == "")
        blank_depth = depth.isNull() | (depth == "")
        return F.struct(
            F.when(blank_pct, F.lit(0.0)).otherwise(to_double(pct)).alias("pct"),
            F.when(blank_depth, F.lit(None).cast("double")).otherwise(to_double(depth)).alias("depth"),
            drainage.alias("drainage"),
            ((~blank_pct & to_double(pct).isNull()) | (~blank_depth & to_double(depth).isNull())).alias("bad"),
        )

    comps = F.transform("t", component)
    parsed = u.select("request_key", F.when(F.col("body").isNotNull(), table).alias("t")).withColumn(
        "c", F.when(F.col("t").isNotNull(), comps)
    ).drop("t")
    valid = (F.size("c") > 0) & ~F.exists("c", lambda x: x["bad"])
    with_depth = F.filter("c", lambda x: x["depth"].isNotNull())
    num = F.aggregate(with_depth, F.lit(0.0), lambda acc, x: acc + x["pct"] * x["depth"])
    den = F.aggregate(with_depth, F.lit(0.0), lambda acc, x: acc + x["pct"])
    first = F.col("c")[0]
    return parsed.select(
        "request_key",
        F.when(valid, F.size("c")).cast("int").alias("n_soil_components"),
        F.when(valid, first["drainage"]).alias("drainage_class_dom"),
        F.when(valid, first["depth"]).alias("wtdepannmin_dom"),
        F.when(valid & (den > 0), rnd(num / den, digits)).alias("wtdepannmin_wavg"),
    )


def parse_prism_responses(responses: DataFrame, digits: int = 1) -> DataFrame:
    """Annual precipitation normal: sum of the numeric last fields of monthly lines."""
    u = usable_responses(responses, "prism")
    lines = F.split(F.col("body"), r"\r?\n|\r")
    vals = F.transform(lines, lambda ln: F.split(F.regexp_replace(ln, r"(?U)^\s+|\s+$", ""), ","))
    picked = F.transform(
        F.filter(vals, lambda p: F.size(p) >= 4),
        lambda p: to_double(F.element_at(p, -1)),
    )
    nums = F.filter(picked, lambda v: v.isNotNull())
    total = F.aggregate(nums, F.lit(0.0), lambda acc, v: acc + v)
    return u.select(
        "request_key",
        F.when(F.col("body").isNotNull() & (F.size(nums) > 0), rnd(total, digits)).alias("prism_ppt_annual_mm"),
    )


def parse_daymet_responses(responses: DataFrame) -> DataFrame:
    """Daily precipitation series per point from landed climate text.

    Lines with at least 3 fields whose first three parse as numbers give
    (year, yday, prcp); the last line wins for a repeated (point, day).
    """
    u = usable_responses(responses, "daymet").filter(F.col("body").isNotNull()).select("request_key", *_key_lat_lon(), "body")
    # Keys of one point are numbered before their lines are spread, so that days are compared by a number, not by texts.
    keys = Window.partitionBy("lat", "lon").orderBy("request_key")
    numbered = u.withColumn("key_no", F.row_number().over(keys).cast("bigint"))
    # Lines become rows before their numbers are read, as compiled expressions are faster than array functions.
    # The numbers come from a generator of one row, so that the filter and the day do not parse them again.
    split_lines = F.transform(F.split("body", r"\r?\n|\r"), lambda ln: F.split(ln, ","))
    lines = numbered.select("lat", "lon", "key_no", F.posexplode(split_lines).alias("ln_no", "fields"))
    numbers = F.struct(*[to_double(F.get("fields", F.lit(i))).alias(c) for i, c in enumerate(("y", "d", "prcp"))])
    y, d = F.col("y"), F.col("d")
    rows = lines.select("lat", "lon", "key_no", "ln_no", F.inline(F.array(numbers))).filter(
        y.isNotNull() & d.isNotNull() & F.col("prcp").isNotNull()).select(
        "lat", "lon", "prcp", (F.col("key_no") * F.lit(2**32) + F.col("ln_no")).alias("position"),
        F.when((y >= 1) & (y < 10000) & (F.abs(d) < 4000000),
               F.date_add(F.make_date(y.cast("int"), F.lit(1), F.lit(1)), d.cast("int") - 1)).alias("day"),
    ).filter(F.col("day").isNotNull())
    return rows.groupBy("lat", "lon", "day").agg(F.max_by("prcp", "position").alias("prcp"))


def point_key(digits: int | None = None) -> Column:
    """Join key of a row's lat and lon: rounded to ``digits`` decimals, or as they are."""
    return F.struct(*[(F.col(c) if digits is None else rounded_coordinate(c, digits)).alias(f"k{c}") for c in ("lat", "lon")])


def point_covariates(rows: DataFrame, flood: DataFrame | None, soil: DataFrame | None, prism: DataFrame) -> DataFrame:
    """Attach flood, soil and annual precipitation by rounded coordinate.

    Flood and soil use 5 decimals, precipitation 4.  Each source is a
    left join on the numbers of the landed key, so a missing source nulls
    only its own columns and rows without coordinates stay.  Flood and soil
    columns are left out when None is given.
    """
    def keyed(df: DataFrame, cols: list[str], name: str) -> DataFrame:
        k = df.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(point_key().alias(name), "request_key", *cols)
        # Two landed keys can write one point: take the smallest key's answer.
        return k.groupBy(name).agg(F.min_by(F.struct(*cols), F.col("request_key")).alias("_v")).select(name, "_v.*")

    flood_cols = ["fld_zone", "fld_zone_subty", "sfha_tf", "flood_risk_ord"]
    soil_cols = ["wtdepannmin_dom", "wtdepannmin_wavg", "drainage_class_dom", "n_soil_components"]
    prism_k = prism.select("request_key", *_key_lat_lon(), "prism_ppt_annual_mm")
    out = rows.withColumn("_k5", point_key(5)).withColumn("_k4", point_key(4))
    if flood is not None:
        out = out.join(keyed(flood, flood_cols, "_f5"), F.col("_k5") == F.col("_f5"), "left").drop("_f5")
    if soil is not None:
        soil_k = soil.select("request_key", *_key_lat_lon(), *soil_cols)
        out = out.join(keyed(soil_k, soil_cols, "_s5"), F.col("_k5") == F.col("_s5"), "left").drop("_s5")
    out = out.join(keyed(prism_k, ["prism_ppt_annual_mm"], "_p4"), F.col("_k4") == F.col("_p4"), "left").drop("_p4")
    return out.drop("_k5", "_k4")


COVERED = ["fld_zone", "sfha_tf", "flood_risk_ord", "wtdepannmin_dom", "wtdepannmin_wavg", "drainage_class_dom", "n_soil_components", "prism_ppt_annual_mm"]


def covariate_coverage(rows: DataFrame, high_hazard: int = 4) -> DataFrame:
    """Filled count and share of every covariate that ``rows`` has, and its rows of high flood hazard."""
    names = [c for c in COVERED if c in rows.columns]
    filled = [F.count(c) for c in names]
    if "flood_risk_ord" in names:
        names, filled = [*names, "high_flood_risk"], [*filled, F.count_if(F.col("flood_risk_ord") >= high_hazard)]
    entries = F.array(*[F.struct(F.lit(n).alias("covariate"), f.alias("filled")) for n, f in zip(names, filled)])
    return rows.agg(F.count("*").alias("_all"), entries.alias("_e")).select("_all", F.explode("_e").alias("e")).select(
        "e.covariate", "e.filled", F.try_divide("e.filled", "_all").alias("share"))


def top_flood_zones(rows: DataFrame, k: int = 6) -> DataFrame:
    """The k most frequent non-null flood zones, equal counts in the order of their names."""
    return rows.filter(F.col("fld_zone").isNotNull()).groupBy("fld_zone").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "fld_zone").limit(k)


def with_point(rows: DataFrame) -> DataFrame:
    """Rows that have both coordinates."""
    return rows.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())


# ---------------------------------------------------------------------------
# Spatial joins against landed reference geometry
# ---------------------------------------------------------------------------

def polygon_cells(polygons: DataFrame, cell: float) -> DataFrame:
    """Grid cells covered by each polygon's bounding box (for an equi-join)."""
    xs = F.flatten(F.transform("rings", lambda r: F.transform(r, lambda p: p["x"])))
    ys = F.flatten(F.transform("rings", lambda r: F.transform(r, lambda p: p["y"])))
    b = polygons.select(
        "*",
        F.array_min(xs).alias("minx"), F.array_max(xs).alias("maxx"),
        F.array_min(ys).alias("miny"), F.array_max(ys).alias("maxy"),
    )
    return b.select(
        "*",
        F.explode(F.sequence(F.floor(F.col("minx") / cell).cast("long"), F.floor(F.col("maxx") / cell).cast("long"))).alias("cx"),
    ).select(
        "*",
        F.explode(F.sequence(F.floor(F.col("miny") / cell).cast("long"), F.floor(F.col("maxy") / cell).cast("long"))).alias("cy"),
    )


def _crossings(ring, x, y):
    """Number of ring edges crossed by a ray from (x, y) towards +x."""
    n = F.size(ring)
    edges = F.transform(
        F.sequence(F.lit(0), n - 2),
        lambda i: F.struct(F.element_at(ring, i + 1).alias("a"), F.element_at(ring, i + 2).alias("b")),
    )
    def crosses(e):
        a, b = e["a"], e["b"]
        straddles = (a["y"] > y) != (b["y"] > y)
        x_at = a["x"] + F.try_divide((y - a["y"]) * (b["x"] - a["x"]), b["y"] - a["y"])
        return F.when(straddles & (x < x_at), 1).otherwise(0)
    return F.aggregate(F.transform(edges, crosses), F.lit(0), lambda acc, v: acc + v)


def point_in_polygon(x, y, rings_col: str = "rings"):
    """Even-odd rule over all rings (outer first, holes after), planar lon/lat."""
    total = F.aggregate(
        F.transform(F.col(rings_col), lambda r: F.when(F.size(r) >= 3, _crossings(r, x, y)).otherwise(0)),
        F.lit(0), lambda acc, v: acc + v,
    )
    return (total % 2) == 1


def flood_polygon_join(points: DataFrame, polygons: DataFrame, cell: float = 0.05) -> DataFrame:
    """First (smallest polygon_id) flood polygon containing each point.

    The grid cells hold only the polygons' bounding boxes; each point probes
    its own cell, and the rings join the pairs that pass the box test, for
    ray casting on the JVM.  Points outside every polygon get null attributes and rank 0.
    """
    boxes = polygon_cells(polygons.select("polygon_id", "rings"), cell).drop("rings")
    shapes = polygons.select("polygon_id", "fld_zone", "zone_subty", "sfha_tf", "rings")
    pts = points.select("lat", "lon").filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()).distinct()
    pts = pts.withColumn("px", F.floor(F.col("lon") / cell).cast("long")).withColumn(
        "py", F.floor(F.col("lat") / cell).cast("long"))
    cand = pts.join(boxes, (pts["px"] == boxes["cx"]) & (pts["py"] == boxes["cy"]), "inner").filter(
        (F.col("lon") >= F.col("minx")) & (F.col("lon") <= F.col("maxx"))
        & (F.col("lat") >= F.col("miny")) & (F.col("lat") <= F.col("maxy"))
    ).select("lat", "lon", "polygon_id").join(shapes, "polygon_id").filter(point_in_polygon(F.col("lon"), F.col("lat")))
    best = cand.groupBy("lat", "lon").agg(
        F.min_by(F.struct("polygon_id", "fld_zone", "zone_subty", "sfha_tf"), F.col("polygon_id")).alias("p")
    ).select(F.col("lat").alias("b_lat"), F.col("lon").alias("b_lon"), "p")
    j = points.join(best, (points["lat"] == best["b_lat"]) & (points["lon"] == best["b_lon"]), "left")
    return j.select(
        *[c for c in points.columns],
        F.col("p.polygon_id").alias("polygon_id"),
        F.col("p.fld_zone").alias("fld_zone"),
        F.col("p.zone_subty").alias("zone_subty"),
        F.col("p.sfha_tf").alias("sfha_tf"),
        F.when(F.col("p").isNull(), F.lit(0)).otherwise(flood_rank(F.col("p.fld_zone"), F.col("p.zone_subty"))).cast("int").alias("flood_risk_ord"),
    )


def raster_blocks(tiles: DataFrame, block: int = RASTER_BLOCK) -> DataFrame:
    """The key tiles cut into blocks of consecutive cells: tile_ord, block, nodata, cells.

    Land this table once per raster release; a lookup then reads one small
    array instead of a whole tile.
    """
    last = F.floor((F.size("cells") - 1) / block).cast("int")
    cut = tiles.filter(F.size("cells") > 0).select("tile_ord", "nodata", "cells", F.explode(F.sequence(F.lit(0), last)).alias("block"))
    return cut.select("tile_ord", "block", "nodata", F.slice("cells", F.col("block") * block + 1, F.lit(block)).alias("cells"))


def raster_sample(points: DataFrame, tiles: DataFrame, blocks: DataFrame | None = None,
                  grid: float = 0.5, block: int = RASTER_BLOCK) -> DataFrame:
    """Map-unit key under each point from overlapping key tiles.

    Tiles are tried by ascending ``tile_ord``; bounds are inclusive, the
    cell index is clamped to the last row and column, and a nodata value
    falls through to the next tile.  Points meet the tile bounds in the cell
    of a grid of ``grid`` degrees that both touch, then the block of the
    tile that holds their raster cell, where it is read by position.
    """
    bounds = tiles.select("tile_ord", "left", "bottom", "right", "top", "cell_size", "n_rows", "n_cols")
    blocks = raster_blocks(tiles, block) if blocks is None else blocks
    pts = points.select("lat", "lon").filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()).distinct()
    def steps(low: str, high: str) -> Column:
        return F.explode(F.sequence(F.floor(F.col(low) / grid), F.floor(F.col(high) / grid)))
    touched = bounds.select("*", steps("left", "right").alias("gx")).select("*", steps("bottom", "top").alias("gy"))
    placed = pts.withColumns({"gx": F.floor(F.col("lon") / grid), "gy": F.floor(F.col("lat") / grid)})
    cand = placed.join(touched, ["gx", "gy"]).filter(
        F.col("lon").between(F.col("left"), F.col("right")) & F.col("lat").between(F.col("bottom"), F.col("top")))
    col = F.least(F.floor((F.col("lon") - F.col("left")) / F.col("cell_size")), F.col("n_cols") - 1)
    row = F.least(F.floor((F.col("top") - F.col("lat")) / F.col("cell_size")), F.col("n_rows") - 1)
    at = cand.select("lat", "lon", "tile_ord", (row * F.col("n_cols") + col).cast("int").alias("_cell")).withColumn(
        "block", F.floor(F.col("_cell") / block).cast("int"))
    read = at.join(blocks, ["tile_ord", "block"]).select(
        "lat", "lon", "tile_ord", "nodata", F.get("cells", F.col("_cell") % block).alias("value"))
    best = read.filter(F.col("value") != F.col("nodata")).groupBy("lat", "lon").agg(F.min_by("value", "tile_ord").alias("v")).select(
        F.col("lat").alias("b_lat"), F.col("lon").alias("b_lon"), F.col("v").cast("string").alias("mukey")
    )
    j = points.join(best, (points["lat"] == best["b_lat"]) & (points["lon"] == best["b_lon"]), "left")
    return j.drop("b_lat", "b_lon")


def soil_map_unit_attributes(sampled: DataFrame, units: DataFrame) -> DataFrame:
    """Soil covariates of each sampled point from its map-unit key."""
    u = units.select(
        F.col("mukey").alias("u_mukey"),
        F.col("wtdepannmin").alias("wtdepannmin_dom"),
        F.col("wtdepannmin").alias("wtdepannmin_wavg"),
        F.col("drclassdcd").alias("drainage_class_dom"),
        F.lit(None).cast("int").alias("n_soil_components"),
        F.col("wtdepaprjunmin").alias("wtdepaprjunmin_cm"),
        F.col("drclasswettest").alias("drainage_class_wettest"),
        F.col("flodfreqdcd").alias("flood_freq_dcd"),
        F.col("pondfreqprs").alias("ponding_freq_pct_class"),
    )
    return sampled.join(u, sampled["mukey"] == u["u_mukey"], "left").drop("u_mukey")


def soil_component_attributes(sampled: DataFrame, components: DataFrame, digits: int = 2) -> DataFrame:
    """Soil of each sampled point from the components of its map unit.

    The largest component gives the dominant values (equal shares: the
    smallest cokey), the mean depth is weighted by the shares of the
    components that have a depth.  A null share counts as 0.
    """
    share, depth = F.coalesce("comppct_r", F.lit(0.0)), F.col("wtdepannmin")
    weight = F.sum(F.when(depth.isNotNull(), share))
    per_unit = components.groupBy(F.col("mukey").alias("u_mukey")).agg(
        F.count("*").cast("int").alias("n_soil_components"),
        F.min_by(F.struct("drainagecl", "wtdepannmin"), F.struct((-share).alias("s"), F.col("cokey"))).alias("first"),
        F.when(weight > 0, rnd(F.sum(share * depth) / weight, digits)).alias("wtdepannmin_wavg"))
    return sampled.join(per_unit, sampled["mukey"] == per_unit["u_mukey"], "left").select(
        *sampled.columns, "n_soil_components", F.col("first.drainagecl").alias("drainage_class_dom"),
        F.col("first.wtdepannmin").alias("wtdepannmin_dom"), "wtdepannmin_wavg")


# ---------------------------------------------------------------------------
# Dated precipitation
# ---------------------------------------------------------------------------

def _rain_days(dated: DataFrame, daily: DataFrame, lag: int, digits: int, same_year_only: bool = False) -> DataFrame:
    """Days of the series and days asked for by ``dated``: point, day, asked, prcp, day_mm and sum_mm.

    A frame over the days of a point gives every sum, so a longer ``lag``
    needs no more rows.  Job dates are reduced to distinct days first: a
    point has as many rows as its calendar has days, however many jobs it has.
    """
    series = daily.select(point_key().alias("point"), "day", "prcp", F.lit(False).alias("asked"))
    asked = dated.select(point_key(4).alias("point"), F.col("job_day").alias("day")).filter("point.klat IS NOT NULL AND point.klon IS NOT NULL AND day IS NOT NULL")
    days = series.unionByName(asked.distinct().withColumns({"prcp": F.lit(None).cast("double"), "asked": F.lit(True)}))
    group = ["point", F.year("day")] if same_year_only else ["point"]
    by_day = Window.partitionBy(*group).orderBy(F.unix_date("day"))
    return days.select("*", F.max("prcp").over(by_day.rangeBetween(0, 0)).alias("day_mm"),
                       rnd(F.sum("prcp").over(by_day.rangeBetween(-lag, 0)), digits).alias("sum_mm"))


def _join_days(dated: DataFrame, days: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``dated`` with the columns of its point and day, null where there are none."""
    found = days.filter("asked").select(F.col("point").alias("_p"), F.col("day").alias("_d"), *[F.col(c).alias(name) for c, name in columns.items()])
    return dated.withColumn("_k", point_key(4)).join(found, (F.col("_k") == F.col("_p")) & (F.col("job_day") == F.col("_d")), "left").drop("_k", "_p", "_d")


def trailing_precip(dated: DataFrame, daily: DataFrame, lag: int = 3, digits: int = 2, same_year_only: bool = False) -> DataFrame:
    """Precipitation on the job day, and summed from ``lag`` days before it to that day.

    ``dated`` carries ``lat``, ``lon`` and ``job_day``; points match the
    series by their coordinates at 4 decimals.  Missing days are skipped.
    Days of the previous year count unless ``same_year_only``.
    """
    days = _rain_days(dated, daily, lag, digits, same_year_only)
    return _join_days(dated, days, {"day_mm": "precip_jobday_mm", "sum_mm": f"precip_{lag}d_sum_mm"})


def rain_rank(dated: DataFrame, daily: DataFrame, lag: int = 3, digits: int = 2) -> DataFrame:
    """Trailing precipitation of each job and its rank among all days of the same point.

    ``n_days`` counts the days with data at the point, ``rain_rank`` is the
    share of them whose own trailing sum is no larger: 1 means that no day
    was wetter.  Jobs without data in their interval are left out.
    """
    at_point = Window.partitionBy("point")
    up_to = at_point.orderBy("sum_mm").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    days = _rain_days(dated, daily, lag, digits).filter(F.col("sum_mm").isNotNull()).select(
        "point", "day", "asked", "sum_mm", F.count("prcp").over(at_point).alias("n_days"), F.count("prcp").over(up_to).alias("_up_to"))
    ranked = days.withColumn("rain_rank", F.col("_up_to") / F.col("n_days"))
    total = f"precip_{lag}d_sum_mm"
    return _join_days(dated, ranked, {"sum_mm": total, "n_days": "n_days", "rain_rank": "rain_rank"}).filter(F.col(total).isNotNull())
