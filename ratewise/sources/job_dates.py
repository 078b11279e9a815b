"""Typed read of a job-date list (state, locality, ISO date)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REQUIRED = ("state", "rate_center", "job_date")


def check_columns(df: DataFrame, required=REQUIRED) -> None:
    """Fail early when a required column is missing from the input schema."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"job-date input lacks required column(s): {', '.join(missing)}")


def strict_iso_date(c) -> "F.Column":
    """yyyy-MM-dd with two-digit month and day and a real calendar day, else null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(col, "yyyy-MM-dd"))


def scan_job_dates(raw: DataFrame) -> DataFrame:
    """Validate and type job-date rows; state is uppercased, repeats are kept."""
    check_columns(raw)
    return raw.select(
        "entry_id",
        F.upper(F.col("state")).alias("state"),
        "rate_center",
        "job_date",
        strict_iso_date("job_date").alias("job_day"),
    )


def read_job_dates_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a job-date CSV (header row, every column a string) and number its rows."""
    raw = spark.read.option("header", True).option("escape", '"').csv(path)
    check_columns(raw)
    return raw.withColumn("entry_id", F.monotonically_increasing_id())
