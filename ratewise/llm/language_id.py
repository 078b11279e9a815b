"""Language identification by character models with interpolated Kneser-Ney smoothing.

One model per language is fitted on a bounded sample of labelled rows and
kept as sorted arrays of n-gram hashes with the log probabilities of all
languages side by side, so that one binary search per character scores
every language.  The language with the lowest cross-entropy per character
wins.  A text is rejected when even that is well above what is usual for
labelled texts that the counts have not used.

Null texts and texts without a letter are ``und`` with score 0 and
rejected, and so is everything when there are no labelled rows.  Ties go
to the first language in code-point order.  Rows are independent.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = 4
DISCOUNT = 0.75
UNDETERMINED = "und"
#: Bounds of the labelled sample: rows of a language, rows in all (with ``FEWEST`` for every language), characters of a row.
ROWS_PER_LANGUAGE, ROWS, FEWEST, ROW_CHARS = 400, 10_000, 10, 1 << 13
#: One sampled row in so many calibrates the rejection instead of being counted.
CALIBRATION_SHARE = 5
#: A text is rejected above the calibration rows' median cross-entropy times this, if it has enough characters.
#: The median stays put when some rows are mostly keys or numbers.
SLACK, ENOUGH = 1.5, 30

_letters: np.ndarray | None = None


def letter_codes(text: str) -> np.ndarray:
    """Lower-case letters as code points, every run of other characters as one space, after a start of spaces."""
    global _letters
    if _letters is None:
        _letters = np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), dtype=bool, count=sys.maxunicode + 1)
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letter = _letters[codes]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    return np.concatenate([np.full(ORDER - 1, 32, np.uint32), np.where(letter, codes, 32)[keep].astype(np.uint32)])


def _hashes(codes: np.ndarray) -> list[np.ndarray]:
    """hashes[k][i]: hash of the k characters that end at scored character i; the start only serves as context."""
    wide = codes.astype(np.uint64) + np.uint64(1)
    n = len(codes) - ORDER + 1
    out, current = [np.zeros(n, np.uint64)], np.zeros(n, np.uint64)
    power = np.uint64(1)
    for k in range(ORDER):
        current = current + wide[ORDER - 1 - k : ORDER - 1 - k + n] * power
        out.append(current)
        power = np.uint64(int(power) * 0x9E3779B97F4A7C15 % (1 << 64))
    return out


def _contexts(codes: np.ndarray) -> list[np.ndarray]:
    """contexts[k][i]: hash of the k - 1 characters before scored character i."""
    shifted = _hashes(np.concatenate([[np.uint32(32)], codes[:-1]]).astype(np.uint32))
    return [shifted[0], *shifted[:ORDER]]


@dataclass
class Level:
    """One order of the model: n-grams and contexts sorted by hash, with a column per language."""

    grams: np.ndarray
    log_p: np.ndarray
    contexts: np.ndarray
    log_backoff: np.ndarray


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class LanguageModels:
    """Models of all languages; ``limits`` are the rejection thresholds."""

    def __init__(self, texts: dict[str, list[str]]):
        self.languages = sorted(texts)
        self.limits = np.full(len(self.languages), np.inf)
        seen = [self._counted(texts[language]) for language in self.languages]
        self.floor = -np.log(1 + len(np.unique(np.concatenate([s[1][0] for s in seen]))))
        self.levels: list[Level] = []
        below = None
        for k in range(1, ORDER + 1):
            below = self._level(k, seen, below)
            self.levels.append(below)

    @staticmethod
    def _counted(texts: list[str]) -> list[np.ndarray]:
        """Per order: columns (n-gram, context, n-gram without its first character, occurrences)."""
        parts: list[list[np.ndarray]] = [[] for _ in range(ORDER + 1)]
        for text in texts:
            codes = letter_codes(text)
            grams, contexts = _hashes(codes), _contexts(codes)
            for k in range(1, ORDER + 1):
                found, first, n = np.unique(grams[k], return_index=True, return_counts=True)
                parts[k].append(np.stack([found, contexts[k][first], grams[k - 1][first], n.astype(np.uint64)]))
        out = [np.zeros((4, 0), np.uint64)]
        for part in parts[1:]:
            every = np.concatenate(part, axis=1)
            _, first, at = np.unique(every[0], return_index=True, return_inverse=True)
            merged = every[:, first]
            merged[3] = np.bincount(at, every[3].astype(float)).astype(np.uint64)
            out.append(merged)
        return out

    def _level(self, k: int, seen: list[list[np.ndarray]], below: Level | None) -> Level:
        every = np.concatenate([s[k] for s in seen], axis=1)
        grams, first = np.unique(every[0], return_index=True)
        of_context, shorter = every[1][first], every[2][first]
        contexts = np.unique(of_context)
        at = np.searchsorted(contexts, of_context)
        log_p, log_backoff = np.empty((len(grams), len(seen))), np.empty((len(contexts), len(seen)))
        for column, s in enumerate(seen):
            if k == ORDER:
                found, n = s[k][0], s[k][3]
            else:  # in how many different longer n-grams it occurs
                found, n = np.unique(s[k + 1][2], return_counts=True)
            counts = np.zeros(len(grams))
            counts[np.searchsorted(grams, found)] = n
            total = np.bincount(at, counts, len(contexts))
            kinds = np.bincount(at, counts > 0, len(contexts))
            backoff = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
            lower = np.exp(self.floor if below is None else below.log_p[np.searchsorted(below.grams, shorter), column])
            log_p[:, column] = np.log(np.maximum(counts - DISCOUNT, 0) / np.maximum(total, 1)[at] + backoff[at] * lower)
            log_backoff[:, column] = np.log(backoff)
        return Level(grams, log_p, contexts, log_backoff)

    def cross_entropy(self, text: str) -> tuple[np.ndarray, int]:
        """Mean negative log probability per character under each language, and the number of characters."""
        codes = letter_codes(text)
        grams, contexts = _hashes(codes), _contexts(codes)
        total = np.zeros(len(self.languages))
        left = np.arange(len(grams[0]))
        for k in range(ORDER, 0, -1):
            level = self.levels[k - 1]
            at, found = _find(level.grams, grams[k][left])
            total += np.bincount(at[found], minlength=len(level.grams)) @ level.log_p if found.sum() > len(level.grams) \
                else level.log_p[at[found]].sum(axis=0)
            left = left[~found]
            if not len(left):
                break
            at, found = _find(level.contexts, contexts[k][left])
            total += level.log_backoff[at[found]].sum(axis=0)
        return -(total + len(left) * self.floor) / len(grams[0]), len(grams[0])

    def calibrate(self, texts: dict[str, list[str]]) -> None:
        """Sets each language's limit from labelled texts that were not counted."""
        for column, language in enumerate(self.languages):
            scored = [self.cross_entropy(t) for t in texts.get(language, ())]
            usual = [h[column] for h, n in scored if n >= ENOUGH]
            self.limits[column] = SLACK * np.median(usual) if usual else np.inf

    def predict(self, text: str) -> tuple[str, float, bool]:
        """Language, its share of the probability over up to 30 characters, and whether it is rejected."""
        entropy, n = self.cross_entropy(text)
        best = int(np.argmin(entropy))
        share = 1 / np.exp((entropy[best] - entropy) * min(n, ENOUGH)).sum()
        return self.languages[best], float(share), bool(n >= ENOUGH and entropy[best] > self.limits[best])


def labelled_sample(docs: DataFrame, id_col: str, text_col: str, lang_col: str) -> dict[str, list[str]]:
    """Texts of every language within the bounds above, drawn by a hash of the id; long ones give their first part."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.left(F.col(text_col), F.lit(ROW_CHARS)).alias("text"), F.col(lang_col).alias("lang")).where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return {}
    each = max(FEWEST, min(ROWS_PER_LANGUAGE, ROWS // len(counts)))
    span = 1_000_003
    share = F.create_map(*[x for lang, n in counts.items() for x in (F.lit(lang), F.lit(each / n))])
    drawn = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(span)) < F.element_at(share, F.col("lang")) * span)
    texts: dict[str, list[str]] = {}
    for r in drawn.select("lang", "text").limit(2 * each * len(counts)).collect():
        texts.setdefault(r["lang"], []).append(r["text"])
    return {lang: sorted(t) for lang, t in texts.items()}


def fit_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModels | None:
    """Models of the languages that label rows of ``docs``; None without labelled rows."""
    sample = labelled_sample(docs, id_col, text_col, lang_col)
    if not sample:
        return None
    counted = {lang: [t for i, t in enumerate(texts) if i % CALIBRATION_SHARE] or texts for lang, texts in sample.items()}
    models = LanguageModels(counted)
    models.calibrate({lang: texts[::CALIBRATION_SHARE] for lang, texts in sample.items()})
    return models


def language_of(models: LanguageModels | None, text: Column) -> Column:
    """A struct (lang, score, rejected) for each text."""
    nothing = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    if models is None:
        return nothing

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([models.predict(t) if t else (UNDETERMINED, 0.0, True) for t in texts],
                               columns=["lang", "score", "rejected"])

    predicted = F.pandas_udf(predict, "lang string, score double, rejected boolean")
    has_letter = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    return F.when(has_letter, predicted(F.when(has_letter, text))).otherwise(nothing)
