"""Near-duplicates by SimHash fingerprints and multi-index hashing.

A fingerprint bit is set where more than half of the text's shingle hashes
have it set.  To find all fingerprints within ``max_bits`` of each other,
the 64 bits are divided into segments with one radius each, the radii
adding up to ``max_bits - segments + 1``: two fingerprints that close
agree within its radius in at least one segment.  Every distinct
fingerprint is looked up under all values of each segment's Hamming ball,
and each match is verified on all 64 bits.  Equal fingerprints are one
entry throughout, so copies never meet each other.

Texts without words, null ones included, have fingerprint zero and are
linked like any other.  Repeated rows share a fingerprint and a component.
A component is never named by a null id, and rows with null ids are never
dropped.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import run_path
from ..sources.tables import materialize
from .components import connected_components
from .words import SPACE_CLASS, text_of

_WORD = re.compile(rf"[^{SPACE_CLASS}]+".encode())
SEED = 42
SHINGLE_WORDS, MAX_BITS = 4, 4
#: Widths of the index segments, from the lowest bit; the last ones get the larger radii.
SEGMENTS = (22, 21, 21)


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of the shingles of a whole text, with A-Z in lower case."""
    import xxhash

    words = _WORD.findall(text.encode("utf-8", "surrogatepass").lower())
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        hashes = [xxhash.xxh64_intdigest(joined, SEED)]
    else:
        ends = np.cumsum([len(w) + 1 for w in words]) - 1
        starts = np.concatenate([[0], ends[:-1] + 1])
        digest = xxhash.xxh64_intdigest
        hashes = [digest(joined[s:e], SEED) for s, e in zip(starts.tolist(), ends[shingle_words - 1 :].tolist())]
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = np.array(hashes[i : i + (1 << 16)], dtype="<u8")
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    def each(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")
    return F.pandas_udf(each, "long")(text)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def ball(max_bits: int, segments: tuple[int, ...] = SEGMENTS) -> list[tuple[int, int, int]]:
    """(segment, its mask, bits to flip) for every value of every segment's Hamming ball, as signed longs."""
    spare = max_bits - len(segments) + 1
    if spare < 0:
        raise ValueError("fewer segments are needed for so few bits")
    radii = [(spare + i) // len(segments) for i in range(len(segments))]
    out, low = [], 0
    for number, (width, radius) in enumerate(zip(segments, radii)):
        mask = _signed(((1 << width) - 1) << low)
        for flips in range(radius + 1):
            for bits in combinations(range(low, low + width), flips):
                out.append((number, mask, _signed(sum(1 << b for b in bits))))
        low += width
    return out


def near_fingerprints(entries: DataFrame, max_bits: int = MAX_BITS, segments: tuple[int, ...] = SEGMENTS) -> DataFrame:
    """Pairs (a, b) of the ids of distinct fingerprints at most ``max_bits`` apart; entries hold (fp, id)."""
    def keyed(values: list[tuple[int, int, int]], fp: str, node: str) -> DataFrame:
        probes = F.explode(F.array(*[F.struct(F.lit(s).alias("segment"), F.lit(m).cast("long").alias("mask"),
                                              F.lit(f).cast("long").alias("flip")) for s, m, f in values]))
        return entries.select(F.col("fp").alias(fp), F.col("id").alias(node), probes.alias("p")).select(
            fp, node, F.col("p.segment").alias("segment"), F.col(fp).bitwiseXOR(F.col("p.flip")).bitwiseAND(F.col("p.mask")).alias("value"))
    values = ball(max_bits, segments)
    table = keyed([v for v in values if v[2] == 0], "fp_b", "b")
    found = keyed(values, "fp_a", "a").join(table, ["segment", "value"]).where(
        (F.col("fp_a") < F.col("fp_b")) & (F.bit_count(F.col("fp_a").bitwiseXOR(F.col("fp_b"))) <= max_bits))
    return found.select("a", "b").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, fingerprint (signed long) and component_id (smallest id reachable over links) of every row."""
    folder = run_path(docs.sparkSession, "simhash")
    prints = materialize(docs.select(F.col(id_col).alias("doc_id"), fingerprints(text_of(text_col), shingle_words).alias("fp")),
                         f"{folder}/fingerprints")
    entries = materialize(prints.groupBy("fp").agg(F.min("doc_id").alias("id")), f"{folder}/entries")
    reached = connected_components(near_fingerprints(entries.where("id IS NOT NULL"), max_bits), "a", "b")
    named = entries.join(reached, entries["id"] == reached["node"], "left").select(
        "fp", F.coalesce("component", "id").alias("component_id"))
    return prints.join(materialize(named, f"{folder}/components"), "fp").select(
        "doc_id", F.col("fp").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with the smallest id of each group of near-duplicates; all columns are kept as they are."""
    found = near_duplicates(docs, id_col, text_col, shingle_words, max_bits)
    dropped = found.where("doc_id != component_id").select(F.col("doc_id").alias("_dropped")).distinct()
    return docs.join(dropped, docs[id_col] == dropped["_dropped"], "left_anti")
