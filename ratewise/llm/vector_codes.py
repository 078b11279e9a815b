"""Vector compression to a few bytes by learnt codebooks, in exact integer arithmetic.

Components become ``floor(1024 * x)`` and every vector is cut into equal
parts.  Each part position has a codebook; a vector's code is the number
of the nearest entry for each of its parts.  Codebooks are refined by
Lloyd's method.  Between two rounds only some entries move, and every part
keeps its exact distance to its entry.  Where that entry stayed, the part
is compared with the moved entries alone; otherwise it is compared with
all.  Of equally near entries the one with the lower index wins, so the
outcome is that of a complete search.

The assignments of a round are a table below ``spark.checkpoint.dir``: a
lost executor repeats its share of one round.  Only codebooks and their
sums, whose size does not depend on the number of vectors, pass through
the driver.

Vectors are left out when they are null or empty, hold a null or
non-finite component, have a length that the parts do not divide, or
another length than the first vector by id.  Scaled components beyond
+-2**26 are stored as that limit.  Rows that repeat an id are coded each
for itself, and null ids come last among the first codebook's candidates.
With fewer vectors than entries every vector is an entry.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import run_path
from ..sources.tables import materialize

SCALE, LIMIT = 1024, 1 << 26
PARTS, ENTRIES, ROUNDS = 4, 256, 4
#: Rows compared with a codebook at once.
_ROWS = 4096
_STATE = "vec_id long, label {label}, scaled array<int>, entries array<int>, distances array<long>"


@dataclass(frozen=True)
class Codebooks:
    """``entries[part, index]`` is an integer vector; ``moved[part, index]`` tells whether it differs from the last round."""

    entries: np.ndarray
    moved: np.ndarray

    def digest(self) -> str:
        """SHA-256 of all components in order, as comma-separated decimals."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()

    def updated(self, sums: dict[tuple[int, int], tuple[int, list[int]]]) -> Codebooks:
        """Entries replaced by the mean of their parts, rounded down; unused ones stay."""
        new = self.entries.copy()
        for (part, entry), (count, total) in sums.items():
            new[part, entry] = np.array(total) // count
        return Codebooks(new, (new != self.entries).any(axis=2))


def _squared_distances(rows: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances between all rows and all entries."""
    largest = max(int(np.abs(rows).max(initial=0)), int(np.abs(entries).max(initial=0)))
    # Floating-point products are exact as long as no sum can reach 2**53.
    kind = np.float64 if rows.shape[1] * (2 * largest) ** 2 < 1 << 53 else np.int64
    a, b = rows.astype(kind), entries.astype(kind)
    return ((a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)).astype(np.int64)


def nearest(rows: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Complete search: index and squared distance of the nearest entry, the lower index on ties."""
    found, best = np.empty(len(rows), np.int64), np.empty(len(rows), np.int64)
    for i in range(0, len(rows), _ROWS):
        distances = _squared_distances(rows[i : i + _ROWS], entries)
        found[i : i + _ROWS] = distances.argmin(axis=1)
        best[i : i + _ROWS] = distances.min(axis=1)
    return found, best


def reassigned(rows: np.ndarray, entries: np.ndarray, moved: np.ndarray, found: np.ndarray, best: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The result of ``nearest`` from that of the last round and the entries that moved since."""
    found, best = found.copy(), best.copy()
    lost = moved[found]
    if lost.any():
        found[lost], best[lost] = nearest(rows[lost], entries)
    active = np.flatnonzero(moved)
    if len(active) and not lost.all():
        stayed = np.flatnonzero(~lost)
        rival, distance = nearest(rows[stayed], entries[active])
        rival = active[rival]
        wins = (distance < best[stayed]) | ((distance == best[stayed]) & (rival < found[stayed]))
        found[stayed[wins]], best[stayed[wins]] = rival[wins], distance[wins]
    return found, best


def _matrix(column: pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(rows, -1)


def _lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    rows, width = values.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(rows + 1, dtype=np.int32) * width), pa.array(values.ravel(), kind))


def _assign(state: DataFrame, books: Codebooks, first: bool) -> DataFrame:
    """The state with every part assigned to its nearest entry."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            vectors = _matrix(batch.column("scaled"), n).reshape(n, len(books.entries), -1)
            if first:
                results = [nearest(vectors[:, p], e) for p, e in enumerate(books.entries)]
            else:
                found, best = _matrix(batch.column("entries"), n), _matrix(batch.column("distances"), n)
                results = [reassigned(vectors[:, p], e, books.moved[p], found[:, p], best[:, p]) for p, e in enumerate(books.entries)]
            entries, distances = (np.stack(x, axis=1) for x in zip(*results))
            columns = [batch.column("vec_id"), batch.column("label"), batch.column("scaled"), _lists(entries, pa.int32()), _lists(distances, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "scaled", "entries", "distances"])
    return state.mapInArrow(assign, _STATE.format(label=state.schema["label"].dataType.simpleString()))


def _sums(state: DataFrame, shape: tuple[int, ...]) -> dict[tuple[int, int], tuple[int, list[int]]]:
    """Number and componentwise sum of the parts at every entry: summed per task, then over the tasks."""
    parts, entries, width = shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = np.zeros((parts, entries), np.int64), np.zeros(shape, np.int64)
        for batch in batches:
            n = batch.num_rows
            vectors, found = _matrix(batch.column("scaled"), n).reshape(n, parts, width), _matrix(batch.column("entries"), n).reshape(n, parts)
            for p in range(parts):
                np.add.at(totals[p], found[:, p], vectors[:, p])
                counts[p] += np.bincount(found[:, p], minlength=entries)
        used = np.argwhere(counts > 0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used[:, 0], pa.int32()), pa.array(used[:, 1], pa.int32()), pa.array(counts[counts > 0]), _lists(totals[counts > 0].reshape(-1, width), pa.int64())],
            ["part", "entry", "n", "total"])
    by_task = state.select("scaled", "entries").mapInArrow(add, "part int, entry int, n long, total array<long>")
    total = F.array(*[F.sum(F.col("total")[i]) for i in range(width)])
    return {(r["part"], r["entry"]): (r["n"], r["total"]) for r in by_task.groupBy("part", "entry").agg(F.sum("n").alias("n"), total.alias("total")).collect()}


def _scaled(vectors: DataFrame, id_col: str, vector_col: str, label_col: str, parts: int) -> DataFrame:
    """Ids, labels and scaled integer components of the vectors that can be coded."""
    vector, infinity = F.col(vector_col), float("inf")
    whole = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == infinity))
    kept = vectors.where(vector.isNotNull() & (F.size(vector) > 0) & (F.size(vector) % parts == 0) & whole)
    scaled = F.transform(vector, lambda x: F.floor(F.greatest(F.least(x.cast("double") * SCALE, F.lit(float(LIMIT))), F.lit(-float(LIMIT)))).cast("int"))
    return kept.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).alias("label"), scaled.alias("scaled"))


def compress(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", parts: int = PARTS,
             entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, Codebooks | None]:
    """vec_id, label, entries (one index per part) and distances (squared, per part), and the final codebooks.

    The codebooks are None when no vector can be coded.
    """
    spark, folder = vectors.sparkSession, run_path(vectors.sparkSession, "vector-codes")
    state = _scaled(vectors, id_col, vector_col, label_col, parts)
    starts = state.orderBy(F.col("vec_id").asc_nulls_last(), "scaled").select("scaled").limit(entries)
    first = [r["scaled"] for r in starts.collect()]
    if not first:
        return spark.createDataFrame([], _STATE.format(label=state.schema["label"].dataType.simpleString())).drop("scaled"), None
    length = len(first[0])
    state = state.where(F.size("scaled") == length)
    if any(len(x) != length for x in first):
        starts = state.orderBy(F.col("vec_id").asc_nulls_last(), "scaled").select("scaled").limit(entries)
        first = [r["scaled"] for r in starts.collect()]
    start = np.array(first, np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    books = Codebooks(start, np.ones(start.shape[:2], bool))
    for i in range(rounds + 1):
        state = materialize(_assign(state, books, first=i == 0), f"{folder}/{i}")
        if i < rounds:
            books = books.updated(_sums(state, start.shape))
    return state.drop("scaled"), books
