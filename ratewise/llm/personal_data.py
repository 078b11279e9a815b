"""Personal data in texts: strict formats, and looser candidates judged by boosted trees.

Strict spans (e-mail addresses, IP addresses, card and phone numbers) are
always kept.  Beside them, generators propose every stretch that looks
remotely like one of the kinds; proposals may overlap.  Gradient-boosted
trees score each proposal by its format and its surroundings, and a
threshold per kind, calibrated on examples that the trees have not seen,
decides which ones become spans too.

The trees are fitted on a bounded sample: strict spans of the corpus in
their places are the true examples, also rewritten in looser notations;
the same spans with damaged values (a failing checksum, an octet above
255, too few digits, no domain) are the false ones.  Where the corpus has
no strict spans there are no trees, and only strict spans are returned.

Null and empty texts have no spans.  Rows are independent.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import text_of

KINDS = ("email", "ip", "card", "phone")
#: Bounds of the sample: documents, and bytes of each.
SAMPLE_DOCS, SAMPLE_BYTES = 2000, 1 << 15
TREES, DEPTH = 20, 4
#: Share of accepted examples that must be true, on examples kept for calibration.
PRECISION = 0.995
_CONTEXT = 12


class Span(NamedTuple):
    kind: str
    start: int
    end: int


_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A run of digits is taken whole, so long ones are not tried again from every digit.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(digits: str) -> bool:
    """The checksum of card numbers: every second digit from the right counts double, digit by digit."""
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _is_octet(digits: str) -> bool:
    """At most 255; leading zeros, however many, do not count."""
    value = digits.lstrip("0")
    return len(value) <= 3 and int(value or 0) <= 255


def _emails(text: str) -> Iterator[Span]:
    """Addresses around each @: scanning outwards keeps long texts without one linear."""
    free = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        free = found.end() if found else at + 1
        if found:
            yield Span("email", start, free)
        at = text.find("@", free)


def strict_spans(text: str) -> list[Span]:
    """Spans in the strict formats, by kind and then by position."""
    spans = list(_emails(text))
    if _DIGIT.search(text):
        spans += [Span("ip", *m.span()) for m in _IP.finditer(text) if all(_is_octet(p) for p in m[0].split("."))]
        spans += [Span("card", *m.span()) for m in _CARD.finditer(text) if 16 <= len(d := digits_of(m[0])) <= 19 and luhn(d)]
        if "+" in text:
            spans += [Span("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(digits_of(m[0])) <= 15]
    return spans


_LOOSE_EMAIL = re.compile(r"(?<![\w.%+-])[\w.%+-]{1,64}+ ?(?:@|\(at\)|\[at\]) ?[\w-]{1,63}+(?: ?(?:\.|\(dot\)|\[dot\]) ?[\w-]{2,63}+)+")
_LOOSE_NUMBER = re.compile(r"(?<![\w.])[+(]?[0-9]++(?:[ ()./-]{1,2}[0-9]++)*+(?!\w)")


def candidates(text: str) -> list[Span]:
    """Everything that might be personal data; one stretch may be proposed as several kinds."""
    out = []
    if "@" in text or "(at)" in text or "[at]" in text:
        out += [Span("email", *m.span()) for m in _LOOSE_EMAIL.finditer(text)]
    if _DIGIT.search(text):
        for m in _LOOSE_NUMBER.finditer(text):
            n = len(digits_of(m[0]))
            out += [Span("ip", *m.span())] * (4 <= n <= 12 and len(re.findall("[0-9]+", m[0])) == 4)
            out += [Span("card", *m.span())] * (13 <= n <= 19)
            out += [Span("phone", *m.span())] * (7 <= n <= 15)
    return out


def features(text: str, span: Span) -> list[float]:
    """Format and surroundings of a proposal."""
    value, digits = text[span.start : span.end], digits_of(text[span.start : span.end])
    groups = [len(g) for g in re.findall("[0-9]+", value)]
    before, after = text[max(0, span.start - _CONTEXT) : span.start], text[span.end : span.end + _CONTEXT]
    domain = re.split(r"@|at[)\]]", value)[-1] if span.kind == "email" else ""
    return [
        KINDS.index(span.kind), len(value), len(digits), len(groups), max(groups, default=0), min(groups, default=0), len(set(digits)),
        luhn(digits) if digits else 0, max((int(g) for g in re.findall("[0-9]{1,9}", value)), default=0) <= 255, value.startswith("+"), "(" in value,
        len({c for c in value if not c.isalnum()}), len(re.findall(r"\.|dot", domain)), len(re.split(r"\.|dot[)\]]", domain)[-1]),
        before[-1:].isspace() or not before, after[:1].isspace() or not after, sum(c.isdigit() for c in before + after),
        sum(c.isalpha() for c in before + after), before.rstrip()[-1:] in "=:\"'#" and bool(before.strip()),
    ]


def _looser(kind: str, value: str) -> list[str]:
    """Other ways to write the same value."""
    digits = digits_of(value)
    if kind == "email":
        plain = re.sub("[0-9]", "", value)
        return [plain, plain.replace("@", " (at) "), value.replace("@", " (at) "), value.replace("@", "[at]").replace(".", "[dot]")]
    if kind == "card":
        return [sign.join(re.findall(".{1,4}", digits)) for sign in (" ", ".", "/")]
    if kind == "phone":
        return [value.lstrip("+"), value.lstrip("+").replace(" ", "."), value.split(" ", 1)[-1]]
    return [value.replace(".", ". ")]


def _damaged(kind: str, value: str) -> list[str]:
    """Similar stretches that are not personal data."""
    digits = digits_of(value)
    if kind == "email":
        name, domain = value.split("@", 1)
        return [f"{name}@{domain.split('.')[0]}.0", f"{name} @ {domain.split('.')[0]}.1.2", re.sub("[0-9]", "", name) + " @ 7.30"]
    if kind == "card":
        wrong = digits[:-1] + str((int(digits[-1]) + 5) % 10)
        return [wrong, " ".join(re.findall(".{1,4}", wrong)), digits[:13]]
    if kind == "ip":
        return [".".join(str(int(p) + 256) for p in value.split(".")), value.replace(".", "/")]
    return [digits[:7], digits, "/".join(re.findall(".{1,3}", digits)), "-".join(digits[i : i + 2] for i in range(0, 8, 2))]


def examples(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Feature rows and labels (1 true, 0 false) made from the strict spans of sampled texts."""
    rows, labels = [], []
    for text in texts:
        for span in strict_spans(text):
            value = text[span.start : span.end]
            for label, values in ((1, [value, *_looser(span.kind, value)]), (0, _damaged(span.kind, value))):
                for v in values:
                    changed = text[max(0, span.start - _CONTEXT) : span.start] + v + text[span.end : span.end + _CONTEXT]
                    start = min(_CONTEXT, span.start)
                    rows.append(features(changed, Span(span.kind, start, start + len(v))))
                    labels.append(label)
    return np.array(rows, dtype=float), np.array(labels)


class Trees:
    """Boosted trees as plain nested tuples (feature, threshold, left, right), with a threshold per kind."""

    def __init__(self, model):
        def node(n):
            if n.subtreeDepth() == 0:
                return float(n.prediction())
            return n.split().featureIndex(), float(n.split().threshold()), node(n.leftChild()), node(n.rightChild())
        self.trees = [(weight, node(tree._call_java("rootNode"))) for weight, tree in zip(model.treeWeights, model.trees)]
        self.thresholds = np.full(len(KINDS), np.inf)

    def score(self, row: list[float]) -> float:
        total = 0.0
        for weight, node in self.trees:
            while isinstance(node, tuple):
                node = node[2] if row[node[0]] <= node[1] else node[3]
            total += weight * node
        return total

    def calibrate(self, rows: np.ndarray, labels: np.ndarray) -> None:
        """Per kind, the middle between the lowest score down to which enough examples are true and the next one."""
        scores = np.array([self.score(r) for r in rows.tolist()])
        for kind in range(len(KINDS)):
            own = rows[:, 0] == kind
            order = np.argsort(-scores[own], kind="stable")
            ranked, truth = scores[own][order], labels[own][order]
            last = np.append(ranked[1:] < ranked[:-1], True)[: len(ranked)]
            good = last & (np.cumsum(truth) >= PRECISION * np.arange(1, len(truth) + 1)) & (ranked > 0)
            if good.any():
                lowest = int(np.flatnonzero(good)[-1])
                self.thresholds[kind] = max(0.0, (ranked[lowest] + np.append(ranked, 0.0)[lowest + 1]) / 2)


def fit_trees(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Trees | None:
    """Trees fitted on the strict spans of a bounded sample of documents; None where it has too few."""
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.linalg import Vectors

    spark: SparkSession = docs.sparkSession
    text = F.col(text_col)
    rows = docs.where(text.rlike("[0-9@]") & (F.octet_length(text) <= SAMPLE_BYTES)).select(
        F.xxhash64(F.col(id_col)).alias("draw"), text.alias("text"))
    # The draw is decided on the hashes alone, so that tasks return no texts beyond the sample.
    last = rows.select("draw").orderBy("draw").limit(SAMPLE_DOCS).agg(F.max("draw")).first()[0]
    drawn = rows.where(F.col("draw") <= F.lit(last)).orderBy("draw", "text").limit(SAMPLE_DOCS)
    rows, labels = examples([r["text"] for r in drawn.collect()])
    held = np.arange(len(labels)) % 4 == 0
    if len(set(labels[~held])) < 2:
        return None
    table = spark.createDataFrame([(float(y), Vectors.dense(x)) for x, y in zip(rows[~held], labels[~held])], ["label", "features"]).coalesce(1)
    trees = Trees(GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1).fit(table))
    trees.calibrate(rows[held], labels[held])
    return trees


class Stretches:
    """Disjoint stretches of a text in order, so that an overlap is found by bisection."""

    def __init__(self):
        self.starts: list[int] = []
        self.ends: list[int] = []

    def extend(self, start: int, end: int) -> None:
        """Adds a stretch that starts no earlier than the others, joined to the last one if they overlap."""
        if self.ends and start < self.ends[-1]:
            self.ends[-1] = max(self.ends[-1], end)
        else:
            self.insert(start, end)

    def insert(self, start: int, end: int) -> None:
        """Adds a stretch that meets none of the others."""
        at = bisect_left(self.starts, start)
        self.starts.insert(at, start)
        self.ends.insert(at, end)

    def meets(self, start: int, end: int) -> bool:
        before_end = bisect_left(self.starts, end)
        return before_end > 0 and self.ends[before_end - 1] > start


def added_spans(text: str, strict: list[Span], trees: Trees) -> list[Span]:
    """Accepted proposals, best first, that overlap neither a strict span nor each other."""
    covered = Stretches()
    for s in sorted(strict, key=lambda s: s.start):
        covered.extend(s.start, s.end)
    judged = []
    for span in candidates(text):
        if not covered.meets(span.start, span.end):
            score = trees.score(features(text, span))
            if score >= trees.thresholds[KINDS.index(span.kind)]:
                judged.append((-score, span))
    taken: list[Span] = []
    for _, span in sorted(judged):
        if not covered.meets(span.start, span.end):
            covered.insert(span.start, span.end)
            taken.append(span)
    return taken


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", trees: Trees | None = None) -> DataFrame:
    """doc_id and spans: array of (kind, start, end, strict) in code points, by kind and position."""
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        def one(text: str) -> list[dict]:
            strict = strict_spans(text)
            every = [(s, True) for s in strict] + [(s, False) for s in (added_spans(text, strict, trees) if trees else [])]
            every.sort(key=lambda x: (KINDS.index(x[0].kind), x[0].start))
            return [{"kind": s.kind, "start": s.start, "end": s.end, "strict": k} for s, k in every]

        for texts in batches:
            yield texts.map(one)

    spans = F.pandas_udf(find, "array<struct<kind string, start long, end long, strict boolean>>")
    return docs.select(F.col(id_col).alias("doc_id"), spans(text_of(text_col)).alias("spans"))
