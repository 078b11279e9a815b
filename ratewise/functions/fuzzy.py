"""Weighted string-similarity ratio for fuzzy place matching.

``weighted_ratio`` scores two strings from 0 to 100 the way the public
"WRatio" scorer does: the plain indel ratio, raised by token-sort and
token-set ratios (scaled 0.95) when the lengths are similar, or by
partial and partial-token ratios (scaled 0.9, or 0.6 beyond a length
ratio of 8) when one string is much longer.  One shared word can
therefore lift a pair over a threshold of 85.

The per-pair code is a small helper evaluated inside an Arrow-batched
pandas UDF; Spark partitions the candidate pairs.  ``best_candidates``
finds the best of many candidates without scoring each pair by itself.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# Python workers may not have this package on their path: ship this
# module's code with the task instead of importing it by name.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def lcs_length(a: str, b: str) -> int:
    """Length of the longest common subsequence (bit-parallel)."""
    if not a or not b:
        return 0
    if len(a) < len(b):
        a, b = b, a
    masks: dict[str, int] = {}
    for i, ch in enumerate(a):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    full = (1 << len(a)) - 1
    v = full
    for ch in b:
        u = v & masks.get(ch, 0)
        v = ((v + u) | (v - u)) & full
    return len(a) - bin(v).count("1")


def ratio(a: str, b: str) -> float:
    """Normalized indel similarity, 0-100."""
    total = len(a) + len(b)
    if total == 0:
        return 100.0
    return 200.0 * lcs_length(a, b) / total


def partial_ratio(a: str, b: str) -> float:
    """Best ratio of the shorter string against windows of the longer one."""
    if not a or not b:
        return 0.0
    if len(a) > len(b):
        a, b = b, a
    best = _partial_windows(a, b)
    if best < 100.0 and len(a) == len(b):
        best = max(best, _partial_windows(b, a))
    return best


def _partial_windows(a: str, b: str) -> float:
    n, m = len(a), len(b)
    chars = set(a)
    best = 0.0
    for i in range(1, n):
        if b[i - 1] in chars:
            best = max(best, ratio(a, b[:i]))
            if best == 100.0:
                return best
    for i in range(m - n):
        if b[i + n - 1] in chars:
            best = max(best, ratio(a, b[i:i + n]))
            if best == 100.0:
                return best
    for i in range(m - n, m):
        if b[i] in chars:
            best = max(best, ratio(a, b[i:]))
            if best == 100.0:
                return best
    return best


def _token_set_parts(a: str, b: str):
    ta, tb = set(a.split()), set(b.split())
    return ta, tb, sorted(ta & tb), sorted(ta - tb), sorted(tb - ta)


def token_sort_ratio(a: str, b: str) -> float:
    return ratio(" ".join(sorted(a.split())), " ".join(sorted(b.split())))


def token_set_ratio(a: str, b: str) -> float:
    ta, tb, common, only_a, only_b = _token_set_parts(a, b)
    if not ta or not tb:
        return 0.0
    if common and (not only_a or not only_b):
        return 100.0
    diff_a, diff_b = " ".join(only_a), " ".join(only_b)
    if not common:
        return ratio(diff_a, diff_b)
    sect = len(" ".join(common))
    with_a = sect + 1 + len(diff_a)
    with_b = sect + 1 + len(diff_b)
    # The words that differ are compared within both whole strings, shared words included.
    edits = len(diff_a) + len(diff_b) - 2 * lcs_length(diff_a, diff_b)
    result = 100.0 * (1 - edits / (with_a + with_b))
    r_a = 100.0 * (1 - (1 + len(diff_a)) / (sect + with_a))
    r_b = 100.0 * (1 - (1 + len(diff_b)) / (sect + with_b))
    return max(result, r_a, r_b)


def partial_token_ratio(a: str, b: str) -> float:
    ta, tb, common, only_a, only_b = _token_set_parts(a, b)
    if not ta or not tb:
        return 0.0
    if common:
        return 100.0
    result = partial_ratio(" ".join(sorted(a.split())), " ".join(sorted(b.split())))
    if len(only_a) == len(a.split()) and len(only_b) == len(b.split()):
        return result
    return max(result, partial_ratio(" ".join(only_a), " ".join(only_b)))


def weighted_ratio(a: str | None, b: str | None) -> float:
    """Weighted similarity of two strings, 0-100 (0 if either is empty)."""
    if not a or not b:
        return 0.0
    la, lb = len(a), len(b)
    len_ratio = max(la, lb) / min(la, lb)
    score = ratio(a, b)
    if len_ratio < 1.5:
        return max(score, max(token_sort_ratio(a, b), token_set_ratio(a, b)) * 0.95)
    scale = 0.9 if len_ratio < 8.0 else 0.6
    score = max(score, partial_ratio(a, b) * scale)
    return max(score, partial_token_ratio(a, b) * 0.95 * scale)


@F.pandas_udf(DoubleType())
def _weighted_ratio_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([weighted_ratio(x, y) for x, y in zip(a, b)], dtype="float64")


def weighted_ratio_col(a: Column, b: Column) -> Column:
    """Column of weighted ratios, scored in Arrow batches."""
    return _weighted_ratio_udf(a, b)


def weighted_ratio_bound(a: Column, b: Column) -> Column:
    """A score that ``weighted_ratio`` cannot exceed, from lengths, shared letters and shared words, on the JVM.

    No common subsequence is longer than the number of letters that also
    occur in the other name.  A window of the longer name scores best when
    it holds those letters and nothing else.  A shared word can lift the
    token ratios to 100, and a repeated word makes them judge shorter names.
    """
    la, lb = F.length(a), F.length(b)
    shared = F.least(la - F.length(F.call_function("translate", a, b, F.lit(""))), lb - F.length(F.call_function("translate", b, a, F.lit(""))))
    words_a, words_b = F.split(a, " "), F.split(b, " ")
    repeats = (F.size(F.array_distinct(words_a)) < F.size(words_a)) | (F.size(F.array_distinct(words_b)) < F.size(words_b))
    shorter, longer = F.least(la, lb), F.greatest(la, lb)
    token = F.when(F.arrays_overlap(words_a, words_b), F.lit(95.0)).otherwise(F.lit(0.0))
    scale = F.when(longer < 8 * shorter, F.lit(0.9)).otherwise(F.lit(0.6))
    partial = F.greatest(200.0 * shared / (shorter + shared), token)
    whole = 200.0 * shared / (la + lb)
    return (F.when((shorter == 0) | repeats, F.lit(100.0))
            .when(longer < 1.5 * shorter, F.greatest(whole, token))
            .otherwise(F.greatest(whole, scale * partial)))


#: Longest name that fits the bits of one machine word with its leading space.
LONGEST_PATTERN = 62
#: Candidates scored one by one before the floor is raised.
SCORED_TOGETHER = 8


class TextColumns:
    """ASCII texts stored by character position, so that one text is compared with all of them at once."""

    def __init__(self, texts: list[str]):
        self.lengths = np.array([len(t) for t in texts])
        self.order = np.argsort(-self.lengths, kind="stable")
        padded = np.array([texts[i].encode("ascii") for i in self.order], dtype=f"S{max(self.lengths.max(), 1)}")
        self.codes = padded.view(np.uint8).reshape(len(texts), -1).T.astype(np.intp)
        self.reaching = [int((self.lengths > i).sum()) for i in range(len(self.codes))]

    def lcs_lengths(self, text: str) -> np.ndarray:
        """``lcs_length`` of ``text``, of at most 63 characters, and each of the texts."""
        masks = np.zeros(256, np.uint64)
        for i, ch in enumerate(text):
            masks[ord(ch)] |= np.uint64(1 << i)
        v = np.full(len(self.order), (1 << len(text)) - 1, np.uint64)
        for codes, n in zip(self.codes, self.reaching):
            u = v[:n] & masks[codes[:n]]
            v[:n] = (v[:n] + u) | (v[:n] - u)
        out = np.empty(len(v), np.int64)
        out[self.order] = len(text) - np.bitwise_count(v & np.uint64((1 << len(text)) - 1)).astype(np.int64)
        return out


def _spaced(words) -> str:
    """Sorted words, each after a space: two such texts share the first space and then what the joined words share."""
    return "".join(f" {w}" for w in sorted(words))


class Candidates:
    """Normalized candidate names, prepared for the weighted ratios of many names."""

    def __init__(self, names: list[str]):
        self.names = names
        self.words = [n.split() for n in names]
        self.plain, self.sorted = TextColumns(names), TextColumns([_spaced(w) for w in self.words])
        self.repeats = np.array([len(set(w)) < len(w) for w in self.words])
        self.n_words = np.array([len(w) for w in self.words])
        self.holding: dict[str, list[int]] = {}
        for i, words in enumerate(self.words):
            for w in set(words):
                self.holding.setdefault(w, []).append(i)
        self.without: dict[frozenset, tuple[np.ndarray, TextColumns]] = {}

    def _rest(self, common: frozenset) -> tuple[np.ndarray, TextColumns]:
        """Candidates that hold all ``common`` words, and their other words."""
        if common not in self.without:
            rows = sorted(set.intersection(*[set(self.holding[w]) for w in common]))
            self.without[common] = np.array(rows), TextColumns([_spaced(set(self.words[i]) - common) for i in rows])
        return self.without[common]

    def _token_set_ratios(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """``token_set_ratio`` of the candidates that share a word, and which ones these are."""
        shared = np.zeros(len(self.names), np.int64)
        for bit, w in enumerate(words):
            shared[self.holding.get(w, [])] |= 1 << bit
        out = np.zeros(len(self.names))
        for key in np.unique(shared[shared > 0]).tolist():
            common = frozenset(w for bit, w in enumerate(words) if key >> bit & 1)
            rows, rest = self._rest(common)
            diff = _spaced(set(words) - common)
            a, b, sect = len(diff) - 1, rest.lengths - 1, len(" ".join(common))
            edits = a + b - 2 * (rest.lcs_lengths(diff) - 1)
            with_a, with_b = sect + 1 + a, sect + 1 + b
            best = np.maximum(100.0 * (1 - edits / (with_a + with_b)), 100.0 * (1 - (1 + a) / (sect + with_a)))
            best = np.maximum(best, 100.0 * (1 - (1 + b) / (sect + with_b)))
            exactly = shared[rows] == key
            out[rows[exactly]] = np.where((a < 0) | (b < 0), 100.0, best)[exactly]
        return out, shared > 0

    def _limits(self, name: str) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest possible weighted ratio of every candidate, equal where the ratio is known."""
        words, lb = name.split(), self.plain.lengths
        if not name or len(name) > LONGEST_PATTERN or len(set(words)) < len(words):
            return np.zeros(len(lb)), np.full(len(lb), 100.0 if name else 0.0)
        total, short, long = len(name) + lb, np.minimum(len(name), np.maximum(lb, 1)), np.maximum(len(name), lb)
        lcs, by_word = self.plain.lcs_lengths(name), np.maximum(self.sorted.lcs_lengths(_spaced(words)) - 1, 0)
        whole = 200.0 * lcs / total
        token_set, shares = self._token_set_ratios(words)
        close = np.maximum(whole, np.maximum(200.0 * by_word / total, token_set) * 0.95)
        scale = np.where(long / short < 8.0, 0.9, 0.6)
        # The best window of the longer name holds the common letters and nothing else.
        partial = np.maximum(200.0 * lcs / (short + lcs), np.where(shares, 0.0, 200.0 * by_word / (short + by_word) * 0.95)) * scale
        low = np.maximum(whole, np.where(shares, 100.0 * 0.95 * scale, 0.0))
        high = np.where(partial < low - 1e-6, low, np.maximum(low, partial) + 1e-6)
        near = long / short < 1.5
        low, high = np.where(near, close, low), np.where(near, close, high)
        low, high = np.where(self.repeats, 0.0, low), np.where(self.repeats, 100.0, high)
        return np.where(lb == 0, 0.0, low), np.where(lb == 0, 0.0, high)

    def best(self, name: str, k: int) -> list[tuple[int, float]]:
        """Positions and weighted ratios of the ``k`` best candidates, equal ones in their order."""
        low, high = self._limits(name)
        k = min(k, len(low))
        while True:
            floor = np.partition(low, -k)[-k]
            unknown = np.flatnonzero((high > low) & (high >= floor))
            if not len(unknown):
                break
            for i in unknown[np.argsort(-high[unknown])[:SCORED_TOGETHER]]:
                low[i] = high[i] = weighted_ratio(name, self.names[i])
        leading = np.flatnonzero(low >= floor)
        return [(int(i), float(low[i])) for i in leading[np.argsort(-low[leading], kind="stable")[:k]]]


def best_candidates(names: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best candidates (``norm``) of each name (``expanded``) by weighted ratio, then by smallest ``geoid``."""
    rows = []
    if len(names) and len(candidates):
        ordered = candidates.sort_values("geoid")
        prepared, state = Candidates(ordered["norm"].tolist()), names["state"].iloc[0]
        rows = [(state, n, prepared.names[i], score) for n in names["expanded"] for i, score in prepared.best(n, k)]
    return pd.DataFrame(rows, columns=["state", "expanded", "norm", "f_score"])


def levenshtein_ratio_col(a: Column, b: Column) -> Column:
    """JVM-side alternative scorer: 100 * (1 - levenshtein / max length)."""
    longest = F.greatest(F.length(a), F.length(b))
    return F.when(longest == 0, F.lit(0.0)).otherwise(
        100.0 * (1 - F.levenshtein(a, b) / longest)
    )
