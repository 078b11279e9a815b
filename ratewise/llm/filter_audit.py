"""What every filter removes, under every order in which the filters can be applied.

A document is reduced to a mask with one bit per filter that it fails, and
the corpus to weights per (part, mask): documents, good ones and toxic
ones.  All orders are then audited on these few rows.

Two matrices give the step that removes a document.  The mask matrix holds
0 where a mask fails a filter and infinity elsewhere; the position matrix
is the inverse permutation of each order, that is the step at which it
applies each filter.  Their min-plus product is the earliest step whose
filter the mask fails.  Adding the weights up at these steps gives the
documents removed there; a failing mask whose removal step comes earlier
makes the filter redundant.

``FILTERS`` are judged on the text alone; ``COPY`` fails documents whose
text a smaller id holds, anywhere in the corpus and whether or not that
document is removed.  Null texts are empty, null parts are the part "",
and null ids are smaller than any other.  Of rows that repeat an id and a
text, one counts as the first and the others as copies.  Labels that repeat
an id count as good or toxic if any of them says so.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import run_path
from ..sources.tables import materialize
from .words import text_of, word_array

#: Filter -> the condition that a document fails it, over ``n_words``, ``n_distinct``, ``n_upper``, ``n_chars`` and ``text``.
FILTERS: dict[str, str] = {
    "A": "n_words < 100",
    "B": "100 * n_distinct < 80 * n_words",
    "C": "100 * n_upper > 10 * n_chars",
    "D": "text RLIKE '[#$%&*|]'",
}
#: The filter that fails copies of another document's text.
COPY = "E"

WEIGHTS = ("n", "good", "toxic")
REPORT = "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"


def _text_mask() -> Column:
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(FILTERS.values())]
    mask = bits[0]
    for b in bits[1:]:
        mask = mask.bitwiseOR(b)
    return mask


def judge(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """One row per document: doc_id, part, digest of the text, mask of failed ``FILTERS``, good and toxic (0 or 1)."""
    text = text_of(text_col)
    words = word_array(text)
    measured = docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), text.alias("text"),
        words.alias("words")).select(
        "doc_id", "part", "text", F.size("words").alias("n_words"), F.size(F.array_distinct("words")).alias("n_distinct"),
        F.length("text").alias("n_chars"), F.regexp_count("text", F.lit("[A-Z]")).alias("n_upper"))
    judged = measured.select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), _text_mask().alias("mask"))
    marks = labels.groupBy(F.col("doc_id").alias("_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    none = F.lit(0)
    return judged.join(marks, F.col("doc_id") == F.col("_id"), "left").select(
        "doc_id", "part", "digest", "mask", F.coalesce("good", none).alias("good"), F.coalesce("toxic", none).alias("toxic"))


def mask_weights(judged: DataFrame) -> DataFrame:
    """Documents, good and toxic ones per (part, mask), with the bit of ``COPY`` set for all but the first of equal texts.

    Only the first document of each text is found; the copies are all
    documents less the first ones, so nothing is joined back.
    """
    rows = materialize(judged, run_path(judged.sparkSession, "failed-filters"))
    first = rows.groupBy("digest").agg(F.min(F.struct("doc_id", "part", "mask", "good", "toxic")).alias("first")).select("first.*")

    def weights(documents: DataFrame) -> DataFrame:
        return documents.groupBy("part", "mask").agg(F.count("*").alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))
    as_copy = F.col("mask").bitwiseOR(F.lit(1 << len(FILTERS))).alias("mask")
    twice = F.array(F.struct("mask", F.lit(1).alias("sign")), F.struct(as_copy, F.lit(-1).alias("sign")))
    firsts = weights(first).select("part", *WEIGHTS, F.explode(twice).alias("m")).select(
        "part", "m.mask", *[(F.col(w) * F.col("m.sign")).alias(w) for w in WEIGHTS])
    total = weights(rows).select("part", as_copy, *WEIGHTS).unionByName(firsts)
    return total.groupBy("part", "mask").agg(*[F.sum(w).alias(w) for w in WEIGHTS]).where("n > 0")


def removal_steps(masks: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Min-plus product: for every mask and order the 0-based step that removes it, infinity if none does."""
    filters = positions.shape[0]
    fails = np.where(masks[:, None] >> np.arange(filters) & 1, 0.0, np.inf)
    steps = np.full((len(masks), positions.shape[1]), np.inf)
    for f in range(filters):
        np.minimum(steps, fails[:, f, None] + positions[f], out=steps)
    return steps


def audit_part(weights: pd.DataFrame, filters: Sequence[str]) -> pd.DataFrame:
    """The report of one part from its weights per mask: one row per order and step."""
    orders = np.array(list(permutations(range(len(filters)))))
    positions = np.argsort(orders, axis=1).T
    masks, amounts = weights["mask"].to_numpy(np.int64), weights[list(WEIGHTS)].to_numpy(np.int64)
    steps = removal_steps(masks, positions)
    removed = np.zeros((len(orders), len(filters) + 1, len(WEIGHTS)), np.int64)
    at = np.where(np.isinf(steps), len(filters), steps).astype(np.int64)
    np.add.at(removed, (np.arange(len(orders)), at), amounts[:, None])
    removed = removed[:, :-1]
    fails = (masks[:, None] >> np.arange(len(filters)) & 1).astype(bool)
    failing = (fails * amounts[:, :1]).sum(axis=0)
    alone = np.array([amounts[masks == 1 << f, 0].sum() for f in range(len(filters))])
    share = np.zeros(len(filters), np.int64)
    np.add.at(share, orders, removed[:, :, 0])
    names = np.array(list(filters))
    return pd.DataFrame({
        "part": weights["part"].iloc[0],
        "filter_order": np.repeat(["".join(names[o]) for o in orders], len(filters)),
        "step": np.tile(np.arange(1, len(filters) + 1), len(orders)),
        "kept": (amounts[:, 0].sum() - removed[:, :, 0].cumsum(axis=1)).ravel(),
        "removed": removed[:, :, 0].ravel(),
        "redundant": (failing[orders] - removed[:, :, 0]).ravel(),
        "unique_fails": alone[orders].ravel(),
        "good_lost": removed[:, :, 1].ravel(),
        "toxic_lost": removed[:, :, 2].ravel(),
        "shapley": share[orders].ravel(),
    })


def audit_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """One row per part, order of the filters and step, with the columns of ``REPORT``."""
    weights = mask_weights(judge(docs, labels, id_col, text_col, part_col))
    filters = [*FILTERS, COPY]
    return weights.groupBy("part").applyInPandas(lambda part: audit_part(part, filters), REPORT)
