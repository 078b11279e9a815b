"""Readers for the landed tables.

Each table is one Parquet dataset ``<base>/<name>.parquet``.  Reads are
lazy; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "prefix_rows", "target_lines", "result_pages", "places", "counties",
    "place_population", "survey_responses", "point_responses",
    "flood_polygons", "soil_map_units", "soil_components", "gazetteer_archives", "soil_raster_tiles", "job_dates",
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one landed table below ``base``."""
    return spark.read.parquet(table_path(base, name))


class Landing:
    """Lazy access to the landed tables of one folder: ``Landing(spark, base).places``.

    Tables given by name take the place of the landed ones.
    """

    def __init__(self, spark: SparkSession, base: str, **given: DataFrame):
        self.spark = spark
        self.base = base
        vars(self).update(given)

    def exists(self, name: str) -> bool:
        """True when the table is landed (its schema can be read) or given."""
        if name in vars(self):
            return True
        try:
            read_table(self.spark, self.base, name).schema
            return True
        except AnalysisException:
            return False

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and read it back.

    Used for frames that several outputs share: they are computed once,
    and the lineage of what follows starts at the written table, so a
    lost executor recomputes from there rather than from the raw input.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
