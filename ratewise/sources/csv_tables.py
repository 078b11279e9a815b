"""Delimited-text forms of the pipeline's tables.

Scraped listings, resolved tables and population files often travel as
CSV with a header row.  Every column is read as a string (so identifiers
keep their leading zeros) and typed once with lenient casts.  An empty
field is null; any other text survives a round trip unchanged, with its
commas, quotes, line breaks and outer white space.  Because a value may
hold line breaks, a file is read by one task; files are therefore written
with a bounded number of rows.
Required columns are checked against the header before any data is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from ..functions.columns import to_double

RAW_COLUMNS = ["clli_query", "npa_nxx", "state", "company", "frn", "rmd", "ocn", "rate_center", "clli",
               "assign_date", "prefix_type", "switch_name", "switch_type", "lata", "tandem"]
RESOLVED_COLUMNS = ["clli_query", "clli", "state", "rate_center", "rate_center_fd", "resolution_method",
                    "confidence", "n_prefixes"]


_FORMAT = {"header": True, "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
#: Rows of one written file, which one task reads later: tens of MB for listings.
ROWS_PER_FILE = 200_000


def read_csv(spark: SparkSession, path: str, required: list[str] = ()) -> DataFrame:
    """All-string CSV with a header; fails when a required column is missing."""
    df = spark.read.options(**_FORMAT, multiLine=True, inferSchema=False).csv(path)
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{path} lacks required column(s): {', '.join(missing)}")
    return df.select(*[F.when(F.col(f"`{c}`") != "", F.col(f"`{c}`")).alias(c) for c in df.columns])


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header; counts per name become a JSON object, largest first, other nested values plain JSON."""
    def text(c: str):
        kind = df.schema[c].dataType
        if isinstance(kind, MapType):
            largest_first = F.array_sort(F.transform(F.map_entries(c), lambda e: F.struct((-e["value"]).alias("n"), e["key"].alias("key"), e["value"].alias("value"))))
            return F.to_json(F.map_from_entries(F.transform(largest_first, lambda e: F.struct(e["key"], e["value"])))).alias(c)
        return F.to_json(c).alias(c) if isinstance(kind, (ArrayType, StructType)) else F.col(c)
    df.select(*[text(c) for c in df.columns]).write.mode("overwrite").options(**_FORMAT, quoteAll=True, maxRecordsPerFile=ROWS_PER_FILE).csv(path)


def read_typed_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """What ``write_csv`` wrote, with the types of ``schema``."""
    df = read_csv(spark, path, schema.names)
    nested = (ArrayType, MapType, StructType)
    return df.select(*[(F.from_json(f.name, f.dataType) if isinstance(f.dataType, nested) else F.col(f.name).try_cast(f.dataType)).alias(f.name)
                       for f in schema.fields])


def with_position(df: DataFrame, name: str = "row_pos") -> DataFrame:
    """Add the row's position in its input (file, split start, row within the task).

    Ordering by it restores input order without a global sort; it breaks
    ties where input order decides.
    """
    return df.withColumn(name, F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
    ))


def read_raw_prefixes(spark: SparkSession, path: str) -> DataFrame:
    """Scraped listing rows from CSV, with ``row_pos`` as their input order."""
    return with_position(read_csv(spark, path, ["clli_query", "npa_nxx", "state", "rate_center", "clli"]))


def read_resolved(spark: SparkSession, path: str) -> DataFrame:
    """A resolved table from CSV: vote distribution parsed from JSON, numbers typed."""
    df = read_csv(spark, path, ["clli_query", "clli", "state", "rate_center"])
    cols = []
    for c in RESOLVED_COLUMNS:
        if c not in df.columns:
            continue
        if c == "rate_center_fd":
            cols.append(F.from_json(c, "map<string,bigint>").alias(c))
        elif c == "confidence":
            cols.append(to_double(c).alias(c))
        elif c == "n_prefixes":
            cols.append(F.col(c).try_cast("bigint").alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def read_population(spark: SparkSession, path: str) -> DataFrame:
    """Place population from CSV; fails when no id or value column is found.

    The id column is the first whose name contains ``geoid`` (else
    ``place``); the value column the first containing ``pop``.
    """
    df = read_csv(spark, path)
    lower = {c.lower(): c for c in df.columns}
    key = next((lower[c] for c in lower if "geoid" in c), None) or next((lower[c] for c in lower if "place" in c), None)
    value = next((lower[c] for c in lower if "pop" in c), None)
    if key is None or value is None:
        raise ValueError(f"{path} lacks a column of place ids or of populations")
    return df.select(F.col(key).alias("geoid"), to_double(value).alias("population"))
