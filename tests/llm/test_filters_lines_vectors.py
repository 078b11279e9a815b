"""Filter audit, line removal and vector codes against plain recomputations, on rows built here."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from odd_rows import ODD

from ratewise.llm import filter_audit, jobs, line_dedup, vector_codes
from ratewise.llm.words import SPACES, WORD

RNG = random.Random(11)
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def documents_to_audit() -> list[tuple]:
    """Made-up texts that fail every combination of the filters, some of them several times over and in two languages."""
    words = [f"w{i}" for i in range(300)]
    texts = []
    for few in (0, 1):
        for repeated in (0, 1):
            for upper in (0, 1):
                for sign in (0, 1):
                    text = [RNG.choice(words[:10]) for _ in range(40 if few else 200)] if repeated else RNG.sample(words, 50 if few else 150)
                    texts.append(" ".join(text).upper() * upper + " ".join(text) * (1 - upper) + " #" * sign)
    rows = [(i, RNG.choice(texts), RNG.choice(["aa", "bb", None]), None) for i in range(120)]
    return [*rows, *[(1000 + i, t, "aa", None) for i, t in ODD]]


def fails(rows: list[tuple]) -> list[set[str]]:
    """Filters that each row fails; of rows equal in id and text the first one is the original."""
    first: dict[str, tuple] = {}
    for n, (i, text, *_) in enumerate(rows):
        first[text or ""] = min(first.get(text or "", (i, n)), (i, n))
    found = []
    for n, (i, text, *_) in enumerate(rows):
        text = text or ""
        words = WORD.findall(text)
        found.append({f for f, failed in {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * sum(c in LETTERS for c in text) > 10 * len(text),
            "D": any(c in "#$%&*|" for c in text), "E": first[text] != (i, n)}.items() if failed})
    return found


def test_audit_equals_filtering_in_every_order(spark, documents):
    rows = documents_to_audit()
    labels = {i: (RNG.choice([0, 1, None]), RNG.choice([0, 1])) for i in range(0, 130, 2)}
    marks = spark.createDataFrame([(i, *x) for i, x in labels.items()], "doc_id long, quality int, toxic int")
    found = {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in filter_audit.audit_filters(documents(rows), marks).collect()}
    failed, want = fails(rows), {}
    for part in {r[2] or "" for r in rows}:
        own = [(rows[n][0], failed[n]) for n in range(len(rows)) if (rows[n][2] or "") == part]
        removed_by = Counter()
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone = [x for x in left if f in x[1]]
                left = [x for x in left if f not in x[1]]
                removed_by[f] += len(gone)
                want[part, "".join(order), step] = [
                    len(left), len(gone), sum(f in x[1] for x in own) - len(gone), sum(x[1] == {f} for x in own),
                    sum(labels.get(i, (0, 0))[0] == 1 for i, _ in gone), sum(labels.get(i, (0, 0))[1] == 1 for i, _ in gone)]
        for (p, order, step), values in want.items():
            if p == part:
                values.append(removed_by[order[step - 1]])
    assert found == {k: tuple(v) for k, v in want.items()} and len(found) == 3 * 600


def test_removal_steps_are_the_earliest_failed_filter():
    positions = np.array([[0, 2], [1, 1], [2, 0]])
    assert filter_audit.removal_steps(np.array([0, 0b001, 0b110]), positions).tolist() == [[np.inf, np.inf], [0, 2], [1, 0]]


def test_shared_lines_go_from_all_but_the_last_document(documents):
    shared = ["The same Footer line in many texts", "shared by exactly three texts", "held by two texts only, stays", "short", "École partagée par plusieurs textes"]
    rows = []
    for i in range(80):
        lines = [f"line {i} {j} with its own words" for j in range(RNG.randint(0, 4))] + RNG.sample(shared[:1] + shared[3:], 2) + ["", " "][: i % 3]
        lines += [shared[1]] * (2 if i in (3, 40, 41) else 0) + [shared[2]] * (i in (5, 6))
        RNG.shuffle(lines)
        rows.append((i, "\n".join(RNG.choice(["", " ", "\t"]) + (x.upper() if i % 7 == 0 and x.isascii() else x) + RNG.choice(["", "\r"]) for x in lines)))
    rows += ODD
    holders = defaultdict(list)

    def key(line: str) -> str:
        return line.strip(SPACES).translate(str.maketrans(LETTERS, LETTERS.lower()))
    for i, text in rows:
        for k in {key(x) for x in (text or "").split("\n")}:
            holders[k].append(i)

    def kept(i: int, text: str | None) -> list[str]:
        return [x for x in (text or "").split("\n") if len(k := key(x)) < 20 or len(holders[k]) < 3 or i == max(holders[k])]
    found = sorted((r["doc_id"], r["text"], r["n_lines"], r["n_dropped"]) for r in line_dedup.drop_shared_lines(documents(rows)).collect())
    want = sorted((i, "\n".join(kept(i, t)), n := (t or "").count("\n") + 1, n - len(kept(i, t))) for i, t in rows)
    assert found == want and sum(r[3] for r in found) > 80


def plain_codes(vectors: list[list[int]], entries: int, rounds: int) -> tuple[list[list[tuple[int, int]]], list]:
    """Lloyd's method with a complete search for every part in every round."""
    width = len(vectors[0]) // 4
    parts = [[v[p * width : (p + 1) * width] for v in vectors] for p in range(4)]
    books, found = [x[:entries] for x in parts], []
    for i in range(rounds + 1):
        found = [[min((sum((a - b) ** 2 for a, b in zip(v, e)), k) for k, e in enumerate(books[p])) for v in parts[p]] for p in range(4)]
        if i < rounds:
            for p in range(4):
                for k in range(len(books[p])):
                    own = [v for v, (_, e) in zip(parts[p], found[p]) if e == k]
                    books[p][k] = [sum(x) // len(own) for x in zip(*own)] if own else books[p][k]
    return [list(x) for x in zip(*found)], books


@pytest.mark.parametrize("spread", [0.004, 2.0, 60000.0])
def test_vector_codes_equal_a_complete_search(spark, spread):
    """A small spread gives many ties and equal entries; a large one leaves exact floating-point products."""
    rows = [(i, [float(np.float32(RNG.gauss(0, spread))) for _ in range(8)], RNG.choice([1, 2, None])) for i in range(300)]
    rows = [(i, [max(-60000.0, min(60000.0, x)) for x in v], label) for i, v, label in rows]
    odd = [(900, None, 1), (901, [1.0, None] * 4, 1), (902, [float("nan")] * 8, 1), (903, [float("-inf")] * 8, 1), (904, [], 1), (905, [1.0] * 7, 1), (906, [1.0] * 4, 1)]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>, label int").repartition(5)
    coded, books = vector_codes.compress(table, entries=16)
    want, entries = plain_codes([[int(np.floor(1024 * x)) for x in v] for _, v, _ in rows], 16, 4)
    found = {r["vec_id"]: list(zip(r["distances"], r["entries"])) for r in coded.collect()}
    assert found == dict(enumerate(want)) and books.entries.tolist() == entries


def test_reassignment_with_few_moved_entries():
    rng = np.random.default_rng(3)
    rows, old = rng.integers(-9, 9, (2000, 3)), rng.integers(-9, 9, (40, 3))
    found, best = vector_codes.nearest(rows, old)
    for moving in ([], [3], [0, 7, 39], list(range(40))):
        new, moved = old.copy(), np.zeros(40, bool)
        new[moving] += 1
        moved[moving] = True
        assert all((a == b).all() for a, b in zip(vector_codes.reassigned(rows, new, moved, found, best), vector_codes.nearest(rows, new)))


def test_embedding_codes_of_a_landed_table(spark, scratch):
    rows = [(1, [0.5] * 4, None), (2, [-0.0001] * 4, None), (3, [0.5] * 4, 7), (4, None, 7)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{scratch}/embeddings.parquet")
    found = {r["vec_id"]: tuple(r)[1:] for r in jobs.embedding_codes(spark, scratch).collect()}
    # Vectors 1 and 3 are equal, so both take entry 0 and entry 2 stays unused.
    books = hashlib.sha256(",".join(["512", "-1", "512"] * 4).encode()).hexdigest()
    assert found == {1: ("00000000", 0, 0, books), 2: ("01010101", 0, 0, books), 3: ("00000000", 0, 0, books)}


def test_empty_tables(spark, documents):
    docs = documents([(1, "x")]).where("doc_id > 1")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(docs, labels).count() == 0 and line_dedup.drop_shared_lines(docs).count() == 0
    coded, books = vector_codes.compress(spark.createDataFrame([(1, None, 2)], "vec_id long, embedding array<float>, label int"))
    assert coded.count() == 0 and books is None
