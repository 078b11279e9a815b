"""Report on a finished run, from its stored wide table alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import vocab
from ..operators.medians import exact_medians
from ..session import run_path
from ..sources.tables import materialize

COVARIATES = ["flood_risk_ord", "wtdepannmin_wavg", "drainage_class_dom", "prism_ppt_annual_mm"]
TOP_ZONES, HIGH_HAZARD = 6, 4


def run_report(wide: DataFrame, weak_below: float = 0.5, unreliable_above: float = 0.30) -> DataFrame:
    """(section, item, n, share, median) of a wide table with one row per resolved pair.

    Sections: ``run`` (all rows, weak ones), ``match`` (methods), ``tier``
    (survey tiers), ``measure`` and ``unreliable`` (survey estimates),
    ``covariate`` (filled values and high hazard) and ``zone`` (the most
    frequent flood zones).  A section is left out when the columns of its
    layer are missing.  All figures come from one pass over the table, which
    counts the rows of every (section, item, value).
    """
    has = set(wide.columns)
    measures = [m for m in vocab.SURVEY_PRESETS["core"] if m in has]
    covariates = [c for c in COVARIATES if c in has]
    entries = [_entry("run", "rows", True), _entry("run", "low_confidence", F.col("confidence") < weak_below)]
    fixed = [("run", "rows"), ("run", "low_confidence")]
    for section, column in (("match", "geo_match_method"), ("tier", "geo_level"), ("zone", "fld_zone")):
        if column in has:
            entries.append(_entry(section, F.col(column), F.col(column).isNotNull()))
    for m in measures:
        entries.append(_entry("measure", m, F.col(m).isNotNull(), F.col(m).cast("double")))
        entries.append(_entry("unreliable", m, F.col(f"{m}_moe_ratio") > unreliable_above))
        fixed += [("measure", m), ("unreliable", m)]
    for c in covariates:
        entries.append(_entry("covariate", c, F.col(c).isNotNull()))
        fixed.append(("covariate", c))
    if "flood_risk_ord" in has:
        entries.append(_entry("covariate", "high_hazard", F.col("flood_risk_ord") >= HIGH_HAZARD))
        fixed.append(("covariate", "high_hazard"))

    spark = wide.sparkSession
    counted = wide.select(F.explode(F.array(*entries)).alias("e")).filter("e.counts").groupBy("e.section", "e.item", "e.value").agg(F.count("*").alias("n"))
    counted = materialize(counted, run_path(spark, "run-report"))
    medians = exact_medians(counted.filter(F.col("section") == "measure"), "item", "value", "n").select(
        F.lit("measure").alias("section"), "item", "median")
    items = spark.createDataFrame([(s, i, 0) for s, i in fixed], "section string, item string, n long")
    sums = counted.select("section", "item", "n").unionByName(items).groupBy("section", "item").agg(F.sum("n").alias("n"))
    zones = sums.filter(F.col("section") == "zone").orderBy(F.desc("n"), "item").limit(TOP_ZONES)
    rows = counted.filter((F.col("section") == "run") & (F.col("item") == "rows")).agg(F.sum("n")).first()[0] or 0
    return sums.filter(F.col("section") != "zone").unionByName(zones).join(medians, ["section", "item"], "left").select(
        "section", "item", "n", F.try_divide("n", F.lit(rows)).alias("share"), "median")


def _entry(section: str, item: str | Column, counts: Column | bool, value: Column | None = None) -> Column:
    """What a row adds to an item: nothing unless ``counts``."""
    return F.struct(F.lit(section).alias("section"), (item if isinstance(item, Column) else F.lit(item)).alias("item"),
                    F.coalesce(F.lit(counts) if isinstance(counts, bool) else counts, F.lit(False)).alias("counts"),
                    (F.lit(None).cast("double") if value is None else value).alias("value"))
