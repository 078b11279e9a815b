"""Exact deduplication in two passes over a Bloom filter.

The first pass counts how often each filter bit is hit and keeps the bits
hit at least twice.  A text whose bits are not all among them occurs once
and passes straight through; only the others are shuffled and grouped by
their full SHA-256.  The filter has a fixed number of 64-bit blocks, so its
broadcast size is bounded whatever the input; a corpus that outgrows it
sends more rows through the grouping and still gets the same result.

Null texts count as empty.  Of equal texts the row with the largest id
stays.  Rows that repeat an id with the same text carry the same marks;
``drop_exact_copies`` keeps one of them.  Null ids lose to any other id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import run_path
from ..sources.tables import materialize
from .words import text_of

#: 64-bit blocks of the filter: at most this many (long, long) rows are broadcast, 16 MB of data.
FILTER_BLOCKS = 1 << 20


def _with_filter_keys(rows: DataFrame, blocks: int) -> DataFrame:
    """Adds the block of each digest and its two bits inside the block."""
    h = F.xxhash64("text_sha256")
    return rows.withColumns({
        "block": F.pmod(h, F.lit(blocks)),
        "bits_hit": F.array(F.pmod(F.xxhash64("text_sha256", F.lit(1)), F.lit(64)).cast("int"),
                            F.pmod(F.xxhash64("text_sha256", F.lit(2)), F.lit(64)).cast("int")),
    })


def repeated_bits(digests: DataFrame, blocks: int = FILTER_BLOCKS) -> DataFrame:
    """First pass: per filter block, the bits that at least two insertions hit."""
    hits = _with_filter_keys(digests, blocks).select("block", F.explode("bits_hit").alias("bit"))
    twice = hits.groupBy("block", "bit").count().where("count > 1")
    return twice.groupBy("block").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("repeated"))


def _possibly_repeated(rows: DataFrame, bits: DataFrame, blocks: int) -> DataFrame:
    """Second pass: adds ``maybe``, false only for texts that occur once."""
    mask = F.expr("shiftleft(1L, bits_hit[0]) | shiftleft(1L, bits_hit[1])")
    return (_with_filter_keys(rows, blocks).join(F.broadcast(bits), "block", "left")
            .withColumn("maybe", F.coalesce(F.col("repeated").bitwiseAND(mask) == mask, F.lit(False)))
            .drop("block", "bits_hit", "repeated"))


def _digests(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Ids and digests, written once so that the texts are read and hashed once."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.sha2(text_of(text_col), 256).alias("text_sha256"))
    return materialize(rows, run_path(docs.sparkSession, "text-digests"))


def _groups(candidates: DataFrame) -> DataFrame:
    """The row that stays and the size of each group of equal texts among the candidates.

    Written as a table so that the join back shuffles both of its sides
    itself, which lets adaptive execution split a group that holds much
    of the corpus.
    """
    groups = candidates.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return materialize(groups, run_path(candidates.sparkSession, "copy-groups"))


def mark_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      filter_blocks: int = FILTER_BLOCKS) -> DataFrame:
    """One row per input row: doc_id, keep_id, group_size, kept, text_sha256."""
    digests = _digests(docs, id_col, text_col)
    checked = _possibly_repeated(digests, repeated_bits(digests, filter_blocks), filter_blocks)
    single = checked.where(~F.col("maybe")).withColumns({"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")})
    candidates = checked.where("maybe")
    grouped = candidates.join(_groups(candidates), "text_sha256")
    return single.unionByName(grouped).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      filter_blocks: int = FILTER_BLOCKS) -> DataFrame:
    """``docs`` with one row left of each group of equal texts; all columns are kept as they are."""
    digests = _digests(docs, id_col, text_col)
    bits = repeated_bits(digests, filter_blocks)
    groups = _groups(_possibly_repeated(digests, bits, filter_blocks).where("maybe"))
    # Maps have no order; other columns decide between rows of one id.
    order = F.struct(*[F.col(f"row.`{f.name}`") for f in docs.schema.fields if "map<" not in f.dataType.simpleString()])
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs[id_col].alias("doc_id"),
                       F.sha2(text_of(text_col), 256).alias("text_sha256"))
    checked = _possibly_repeated(rows, bits, filter_blocks)
    stays = (checked.where("maybe").join(groups, "text_sha256")
             .where(F.col("doc_id").eqNullSafe(F.col("keep_id")))
             .groupBy("text_sha256").agg(F.min_by("row", order).alias("row")))
    return checked.where(~F.col("maybe")).select("row.*").unionByName(stays.select("row.*"))
