"""Mixing sources to target weights.

The words of each source, taken document by document, are packed into
blocks of a fixed length, which is shorter in sources with few words so
that these meet their targets too.  The mix consists of slots, one block each.
Every slot draws its output shard at random, which makes the source counts
of a shard a multinomial draw whose totals over all shards are exactly the
targets.  A source's slots are numbered and mapped to its blocks by a
pseudorandom permutation of the block numbers, once around before any
block comes again, and joined to the blocks by number.  All draws are
functions of the ids, so reruns agree.

Null and empty texts have size zero and are never taken.  Null is a source
of its own, the last in order.  Rows that repeat an id within a source
count as one document.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import run_path
from ..sources.tables import materialize
from .words import text_of, word_count

#: Parts that a source's documents are dealt into, so that no task orders a whole source.
PARTS = 256
#: Slots that one generated row stands for before it is dealt out and expanded.
SLOTS_PER_ROW = 4096
#: Multipliers of the block permutation: primes, one of which does not divide a given block count.
MULTIPLIERS = (15485863, 15485867, 32452843)


@dataclass(frozen=True)
class MixPlan:
    """``weights`` repeat over the ordered sources; ``total`` and ``most`` are relative to the sources' sizes."""

    weights: tuple[float, ...] = (3, 1, 2)
    total: float = 1.5
    most: float = 2.0
    block_words: int = 64
    shards: int = 64


def source_targets(sizes: DataFrame, plan: MixPlan = MixPlan()) -> DataFrame:
    """Adds weight and target to a table of (key, source, source_size) with one row per source.

    What a source's limit cuts off is shared among the others by weight.
    Sources reach their limit in the order of limit per weight, so the
    share per weight of those below it follows from running sums.
    """
    weights = F.array(*[F.lit(float(w)) for w in plan.weights])
    order = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("limit_per_weight", "key")
    before, onward = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    weighted = sizes.withColumn("weight", F.get(weights, F.pmod(F.row_number().over(order) - 1, F.lit(len(plan.weights)))))
    limited = (weighted.withColumn("limit", F.col("source_size") * plan.most)
               .withColumn("limit_per_weight", F.col("limit") / F.col("weight")))
    shared = limited.withColumn("share", (F.sum("source_size").over(everything) * plan.total
                                          - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
                                / F.sum("weight").over(onward))
    below = F.col("limit_per_weight") > F.col("share")
    return (shared.withColumn("level", F.max(F.when(below, F.col("share"))).over(everything))
            .withColumn("target", F.when(below, F.col("level") * F.col("weight")).otherwise(F.col("limit")))
            .select("key", "source", "source_size", "weight", "target"))


def _permuted(number: Column, n: Column, seed: Column) -> Column:
    """A permutation of 0 .. n - 1: an affine map whose multiplier has no factor in common with n."""
    multiplier = F.coalesce(*[F.when(n % p != 0, F.lit(p)) for p in MULTIPLIERS]).cast("long")
    return F.pmod(number * multiplier + F.pmod(seed, n), n)


def _slots(sources: DataFrame, plan: MixPlan) -> DataFrame:
    """All slots of the mix: key, shard, block.  Generated in two steps so that no task expands a whole source."""
    tasks = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = sources.where("n_slots > 0").select(
        "key", "n_blocks", "n_slots", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_slots") - 1,
                                                           F.lit(SLOTS_PER_ROW).cast("long"))).alias("first"))
    slots = runs.repartition(tasks).select(
        "key", "n_blocks", F.explode(F.sequence("first", F.least(F.col("first") + SLOTS_PER_ROW - 1, F.col("n_slots") - 1))).alias("slot"))
    return slots.select(
        "key", F.pmod(F.xxhash64("key", "slot"), F.lit(plan.shards)).cast("int").alias("shard"),
        _permuted(F.pmod("slot", "n_blocks"), F.col("n_blocks"), F.xxhash64("key")).alias("block"))


def _spans(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """Adds ``start``, the words of the source before this document, and the source's ``block_words``.

    Documents are dealt into parts by a hash of the id; running sums inside
    the parts and over the parts' totals add up to the position.
    """
    parted = sized.where("size > 0").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)))
    totals = parted.groupBy("key", "part").agg(F.sum("size").alias("part_size"))
    earlier = Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.join(sources.select("key", "block_words"), "key").select("key", "part", "block_words", F.coalesce(F.sum("part_size").over(earlier), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("key", "part").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = parted.withColumn("inner", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    return placed.join(offsets, ["key", "part"]).withColumn("start", F.col("offset") + F.col("inner"))


def _pieces(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """One row per document and block that it reaches into, with its words in that block."""
    block_words = F.col("block_words")
    first = F.floor(F.col("start") / block_words)
    last = F.floor((F.col("start") + F.col("size") - 1) / block_words)
    cut = _spans(sized, sources).select("key", "doc_id", "start", "size", "block_words", F.explode(F.sequence(first, last)).alias("block"))
    return cut.select("key", "doc_id", "block",
                      (F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block_words)
                       - F.greatest(F.col("start"), F.col("block") * block_words)).alias("words"))


class SourceMix:
    """The mix of one table of documents; its parts are lazy DataFrames over small written tables."""

    def __init__(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                 plan: MixPlan = MixPlan()):
        self.plan = plan
        source = F.col(source_col).cast("string")
        rows = docs.select(F.col(id_col).alias("doc_id"), source.alias("source"),
                           F.coalesce(F.concat(F.lit("="), source), F.lit("")).alias("key"),
                           word_count(text_of(text_col)).alias("size"))
        self.sized = materialize(rows, run_path(docs.sparkSession, "mix-sizes"))
        sizes = self.sized.groupBy("key", "source").agg(F.sum("size").alias("source_size"))
        # Never more than a 64th of the source at once.
        block_words = F.greatest(F.lit(1), F.least(F.lit(plan.block_words), F.floor(F.col("source_size") / 64))).cast("long")
        targets = source_targets(sizes, plan).withColumn("block_words", block_words).withColumns({
            "n_blocks": F.ceil(F.col("source_size") / F.col("block_words")),
            "n_slots": F.round(F.col("target") / F.col("block_words")).cast("long")})
        self.sources = materialize(targets, run_path(docs.sparkSession, "mix-sources"))

    @property
    def slots(self) -> DataFrame:
        """The mix itself: one row per slot with its source (key), output shard and block."""
        return _slots(self.sources, self.plan)

    @property
    def shard_counts(self) -> DataFrame:
        """Blocks that each output shard takes from each source."""
        return self.slots.groupBy("shard", "key").agg(F.count("*").alias("n_blocks"))

    def taken(self) -> DataFrame:
        """Per document: doc_id, source, size, source_size, target, taken (words in the mix, repeats counted)."""
        # The slots grow out of a small table, so their size must not be guessed from it: merge, not broadcast.
        times = self.slots.groupBy("key", "block").agg(F.count("*").alias("times"))
        words = (_pieces(self.sized, self.sources).join(times.hint("merge"), ["key", "block"])
                 .groupBy("key", "doc_id").agg(F.sum(F.col("words") * F.col("times")).alias("taken")))
        none = F.lit(0).cast("long")
        both = self.sized.select("key", "doc_id", "size", none.alias("taken")).unionByName(
            words.select("key", "doc_id", none.alias("size"), "taken"))
        per_doc = both.groupBy("key", "doc_id").agg(F.sum("size").alias("size"), F.sum("taken").alias("taken"))
        return per_doc.join(self.sources, "key").select("doc_id", "source", "size", "source_size", "target", "taken")


def mix_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                  plan: MixPlan = MixPlan()) -> DataFrame:
    """The mix in whole documents: each row comes as often as its words are taken, on average.

    A document taken 1.4 times comes once or, with probability 0.4 by a
    hash of its id, twice.  Columns stay as they are.
    """
    taken = SourceMix(docs, id_col, text_col, source_col, plan).taken()
    chance = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1_000_003)) / 1_000_003
    copies = taken.where("taken > 0").select(
        F.col("doc_id").alias("taken_id"), F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("taken_key"),
        F.floor(F.col("taken") / F.col("size") + chance).cast("int").alias("copies")).where("copies > 0")
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs[id_col].alias("doc_id"),
                       F.coalesce(F.concat(F.lit("="), docs[source_col].cast("string")), F.lit("")).alias("key"))
    matched = rows.join(copies, rows["doc_id"].eqNullSafe(copies["taken_id"]) & (rows["key"] == copies["taken_key"]))
    return matched.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
