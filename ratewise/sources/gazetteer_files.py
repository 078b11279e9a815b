"""Gazetteer files as published: zipped, pipe- or tab-delimited, Latin-1 text.

``read_gazetteer_files`` reads every ``*.zip`` below a folder with the
``binaryFile`` source; ``mapInPandas`` opens each archive's first member,
picks the delimiter from the header line (pipe when it has more pipes
than tabs, else tab) and emits one row per line.  Quote signs are ordinary
characters.  Header names are stripped and matched case-insensitively;
identifiers stay strings, so leading zeros survive.  One archive is one task: a gazetteer release is
reference data of bounded size (tens of thousands of places), and
separate releases or states are separate archives read in parallel.

``read_gazetteer_text`` reads unzipped delimited files with the CSV
source instead, which splits large files across tasks.
"""

from __future__ import annotations

import io
import sys
import zipfile
from typing import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from ..functions.columns import to_double

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Columns of a place gazetteer file, as named in its header.
GAZETTEER_COLUMNS = ["GEOID", "USPS", "NAME", "ALAND", "AWATER", "INTPTLAT", "INTPTLONG"]
NUMERIC_COLUMNS = ["ALAND", "AWATER", "INTPTLAT", "INTPTLONG"]


def sniff_delimiter(header: str) -> str:
    """Pipe when the header line holds more pipes than tabs, else tab."""
    return "|" if header.count("|") > header.count("\t") else "\t"


def _records(content: bytes, columns: list[str]) -> pd.DataFrame:
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        members = [n for n in zf.namelist() if not n.endswith("/")]
        if not members:
            return pd.DataFrame(columns=columns)
        text = zf.read(members[0]).decode("latin-1")
    lines = [line for line in text.split("\n") if line.strip()]
    if not lines:
        return pd.DataFrame(columns=columns)
    delimiter = sniff_delimiter(lines[0])
    header = [name.strip().upper() for name in lines[0].split(delimiter)]
    rows = [line.split(delimiter) for line in lines[1:]]

    def values(column: str) -> list[str | None]:
        if column.upper() not in header:
            return [None] * len(rows)
        at = header.index(column.upper())
        return [(row[at].strip() or None) if at < len(row) else None for row in rows]
    return pd.DataFrame({c: values(c) for c in columns}, dtype=object)


def _schema(columns: list[str]) -> StructType:
    return StructType([StructField("source_file", StringType()), StructField("row_no", LongType())]
                      + [StructField(c, StringType()) for c in columns])


def _is_complete(content: bytes) -> bool:
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as zf:
            return zf.testzip() is None
    except zipfile.BadZipFile:
        return False


@F.pandas_udf(BooleanType())
def complete_archive(content: pd.Series) -> pd.Series:
    """True where the bytes are a whole zip file; one cut short in transfer is not."""
    return content.map(lambda c: c is not None and _is_complete(bytes(c))).astype(bool)


def latest_archives(archives: DataFrame) -> DataFrame:
    """Of each path the latest landed archive that is complete: path, year, content."""
    order = F.struct("fetched_at", "archive_id")
    return archives.filter(complete_archive("content")).groupBy("path").agg(
        F.max_by(F.struct("year", "content"), order).alias("a")).select("path", "a.*")


def read_gazetteer_files(spark: SparkSession, folder: str,
                         columns: list[str] = GAZETTEER_COLUMNS) -> DataFrame:
    """Records of every zipped gazetteer file below ``folder``, all values as strings."""
    return parse_archives(spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(folder), columns)


def parse_archives(files: DataFrame, columns: list[str] = GAZETTEER_COLUMNS) -> DataFrame:
    """Records of zipped gazetteer files given as (path, content), all values as strings."""
    schema = _schema(columns)
    names = [f.name for f in schema.fields]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                rec = _records(bytes(content), columns)
                rec.insert(0, "row_no", range(1, len(rec) + 1))
                rec.insert(0, "source_file", path)
                yield rec[names].astype({"row_no": "int64"})

    return files.select("path", "content").mapInPandas(parse, schema)


def read_gazetteer_text(spark: SparkSession, path: str, delimiter: str | None = None) -> DataFrame:
    """Unzipped delimited gazetteer files, Latin-1, header names stripped.

    The delimiter is sniffed from the first line unless given.
    """
    if delimiter is None:
        first = spark.read.text(path).first()
        delimiter = sniff_delimiter(first[0] if first else "")
    raw = spark.read.csv(path, sep=delimiter, quote="", header=True, encoding="ISO-8859-1", inferSchema=False)
    return raw.select(*[F.col(f"`{c}`").alias(c.strip()) for c in raw.columns])


def typed_gazetteer(raw: DataFrame) -> DataFrame:
    """Lower-case columns, numeric measures as doubles, vintage from the file name."""
    cols = [c for c in raw.columns if c not in ("source_file", "row_no")]
    out = [F.col(c).alias(c.lower()) if c.upper() not in NUMERIC_COLUMNS else to_double(c).alias(c.lower())
           for c in cols]
    extra = []
    if "source_file" in raw.columns:
        year = F.regexp_extract(F.regexp_extract("source_file", r"[^/]*$", 0), r"((?:19|20)\d\d)", 1)
        extra = ["source_file", "row_no", F.when(year != "", year.cast("int")).alias("year")]
    return raw.select(*out, *extra)
