"""Removal of lines that many documents share.

Texts are cut at line feeds.  A line's key is the line without white space
at its ends and with A-Z in lower case.  Every document contributes each of
its keys once, as a 128-bit hash; counting the hashes gives the number of
documents that hold a line.  Keys of at least ``min_chars`` characters held
by at least ``min_docs`` documents are shared: their lines go from all
documents but the one with the largest id, which keeps all its copies.
What is left of a text is put together again by position.

Hashes are counted before they are shuffled, so a line held by most of the
corpus is no larger than another one.  Whole texts are shuffled once, to
meet the positions that go from them.

Null and empty texts are one empty line.  Rows are documents: rows that
repeat an id each count, and all rows with the largest id keep the line.
Null ids are smaller than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import run_path
from ..sources.tables import materialize
from .words import SPACES, ascii_lower, text_of

MIN_CHARS, MIN_DOCS = 20, 3


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def line_key(line: Column) -> Column:
    """What makes two lines equal."""
    return ascii_lower(F.btrim(line, F.lit(SPACES)))


def _key_hash(line: Column, min_chars: int) -> Column:
    """Hash of a line's key; null for keys too short to be shared."""
    return F.when(F.length(F.btrim(line, F.lit(SPACES))) >= min_chars, F.md5(line_key(line)))


def _hashed_lines(docs: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    """Per document the key hashes of its lines in order, written once: both the counting and the removal read them."""
    hashes = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_of(text_col)).alias("text_hash"),
                         F.transform(_lines(text_of(text_col)), lambda line: _key_hash(line, min_chars)).alias("keys"))
    return materialize(hashes, run_path(docs.sparkSession, "line-hashes"))


def shared_keys(hashed: DataFrame, min_docs: int) -> DataFrame:
    """Key hashes held by at least ``min_docs`` documents, with the largest id among them."""
    each = hashed.select("doc_id", F.explode(F.array_distinct("keys")).alias("key")).where("key IS NOT NULL")
    counts = each.groupBy("key").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keep_id"))
    return counts.where(F.col("n_docs") >= min_docs)


def _without(lines: Column, dropped: Column) -> Column:
    """``lines`` without the ascending 0-based positions ``dropped``: the stretches between them, joined."""
    ends = F.concat(dropped, F.array(F.size(lines)))
    starts = F.concat(F.array(F.lit(0)), F.transform(dropped, lambda p: p + 1))
    return F.flatten(F.zip_with(starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)))


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS,
                      min_docs: int = MIN_DOCS) -> DataFrame:
    """One row per input row: doc_id, text (what stays), n_lines, n_dropped."""
    spark = docs.sparkSession
    hashed = _hashed_lines(docs, id_col, text_col, min_chars)
    shared = materialize(shared_keys(hashed, min_docs), run_path(spark, "shared-lines"))
    lines = hashed.select("doc_id", "text_hash", F.posexplode("keys").alias("position", "key")).where("key IS NOT NULL")
    gone = lines.join(shared, "key").where(~F.col("doc_id").eqNullSafe(F.col("keep_id")))
    by_text = gone.groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(F.sort_array(F.collect_set("position")).alias("_dropped"))
    text = text_of(text_col)
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("_text_hash"))
    found = rows.join(by_text, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_hash") == F.col("_hash")), "left")
    lines = _lines(F.col("text"))
    return found.select(
        "doc_id",
        F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(F.array_join(_without(lines, F.col("_dropped")), "\n")).alias("text"),
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(F.size("_dropped"), F.lit(0)).cast("long").alias("n_dropped"))
