"""Every operator against brute force, an exact round trip or held-out accuracy, on rows built here."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from odd_rows import ODD
from pyspark.sql import functions as F

import corpus_pipeline
from ratewise.llm import (
    bpe_reuse,
    chat_format,
    components,
    exact_dedup,
    language_id,
    lm_score,
    personal_data,
    quality_rules,
    simhash,
    source_mix,
    token_count,
)
from ratewise.llm.words import WORD

RNG = random.Random(7)
VOCABULARY = [f"w{i}" for i in range(60)]


def some_text(words: int) -> str:
    return " ".join(RNG.choice(VOCABULARY) for _ in range(words)) + RNG.choice(["", ".\nnew line\n", "  "])


TEXTS = [(i, some_text(RNG.randint(1, 120))) for i in range(60)] + ODD


def by_id(frame) -> dict:
    return {r["doc_id"]: r for r in frame.collect()}


def test_token_counts_equal_the_library(documents, tokenizers):
    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    with open(path, "rb") as f:
        model = token_count.load_model(f.read())
    found = by_id(token_count.count_tokens(documents(TEXTS), path))
    for doc_id, text in TEXTS:
        assert found[doc_id]["n_tokens"] == len(model.encode(text or ""))
        assert found[doc_id]["n_bytes"] == len((text or "").encode())


def test_token_ids_and_decoded_text_equal_the_library(documents, tokenizers):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    found = by_id(bpe_reuse.encode_documents(documents(TEXTS), path))
    for doc_id, text in TEXTS:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(found[doc_id]["ids"], "<u4").tolist() == ids
        assert found[doc_id]["decoded"] == tokenizer.decode(ids, skip_special_tokens=False)


def test_equal_passages_are_cut_alike():
    passage = " ".join(str(i * i) for i in range(2000))
    first, second = (bpe_reuse.cut_points(start + passage) for start in ("", "something else before "))
    assert len(first) > 5 and {c + 22 for c in first} <= set(second)


def test_quality_measurements(documents):
    ledger = by_id(quality_rules.rule_ledger(documents(TEXTS)))
    for doc_id, text in TEXTS:
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in (i, i + 1, i + 2)}
        r = ledger[doc_id]
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))


def test_policies_and_ablation(spark):
    ledger = spark.createDataFrame([(1, 0), (2, 1), (3, 4), (4, 5)], "doc_id long, failed long")
    assert [r["kept"] for r in quality_rules.apply_policy(ledger, 1).orderBy("doc_id").collect()] == [True, False, True, False]
    report = {r["rule"]: (r["failed"], r["removed_only_by"]) for r in quality_rules.rule_ablation(ledger, 2).collect()}
    assert report["few_words"] == (2, 1) and report["many_symbols"] == (2, 1) and report["repeated_lines"] == (0, 0)


@pytest.mark.parametrize("blocks", [1, 1 << 20])
def test_exact_copies(documents, blocks):
    """One filter block makes everything possibly repeated; the result is the same."""
    docs = documents(TEXTS)
    groups = defaultdict(list)
    for doc_id, text in TEXTS:
        groups[text or ""].append(doc_id)
    rows = exact_dedup.mark_exact_copies(docs, filter_blocks=blocks).collect()
    assert len(rows) == len(TEXTS)
    marks = {r["doc_id"]: r for r in rows}
    for text, ids in groups.items():
        for i in ids:
            r = marks[i]
            assert (r["keep_id"], r["group_size"], r["kept"]) == (max(ids), len(ids), i == max(ids))
            assert r["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    left = exact_dedup.drop_exact_copies(docs, filter_blocks=blocks)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == sorted(max(ids) for ids in groups.values())


def check_fluency(documents, unique):
    found = by_id(lm_score.score_documents(documents(unique)))
    words = {i: WORD.findall(t or "") for i, t in unique}
    single = Counter(w for x in words.values() for w in x)
    pairs = Counter(p for x in words.values() for p in zip(x, x[1:]))
    total = sum(single.values())
    for i, x in words.items():
        if not x:
            assert found[i]["n_words"] == 0 and found[i]["log10_score"] is None
            continue
        score = math.log10(single[x[0]] / total) + sum(
            math.log10(pairs[a, b] / single[a] if pairs[a, b] >= 2 else 0.4 * single[b] / total) for a, b in zip(x, x[1:]))
        assert found[i]["n_words"] == len(x) and found[i]["log10_score"] == pytest.approx(score)
    return found


def test_fluency_matches_brute_force(documents):
    check_fluency(documents, TEXTS[:-1])  # a repeated row counts as more of the same document


@pytest.mark.parametrize(("vocabulary", "common"), [(40, 8), (5, 256), (0, 256)])
def test_fluency_counts_words_beyond_the_vocabulary(documents, monkeypatch, vocabulary, common):
    """Made-up texts with many rare words; one of words that occur nowhere else is the least fluent."""
    monkeypatch.setattr(lm_score, "VOCABULARY", vocabulary)
    monkeypatch.setattr(lm_score, "COMMON", common)
    strange = (999, " ".join(f"zq{i}" for i in range(200)))
    found = check_fluency(documents, [*TEXTS[:-1], strange])
    assert found[999]["mean_log10"] == min(r["mean_log10"] for r in found.values() if (r["n_words"] or 0) > 100)


def test_chats_survive_their_own_control_strings(spark):
    """Made-up turns full of control strings come back unchanged, with the loss mask on the assistant's texts."""
    turns = [(1, 0, "user", "\\### Assistant: </turn> ok"), (1, 1, "assistant", "a\n</turn>\n### assistant:\nb\\"), (1, 2, None, None),
             (2, 1, "assistant", "second"), (2, 0, "sys%0A:\ntem", ""), (None, None, "assistant", "x")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    rows = {r["conv_id"]: r for r in chat_format.format_chats(frame).withColumn("loss", chat_format.loss_text(F.col("segments"))).collect()}
    assert all(r["round_trip"] for r in rows.values()) and len(rows) == 3
    assert [tuple(t) for t in rows[1]["turns"]] == [(r or "", t or "") for _, _, r, t in turns[:3]]
    assert [t["role"] for t in rows[2]["turns"]] == ["sys%0A:\ntem", "assistant"]
    assert rows[1]["loss"] == turns[1][3] and rows[2]["loss"] == "second"
    assert rows[2]["formatted"] == "### sys%250A:%0Atem:\n\n</turn>\n### assistant:\nsecond\n</turn>\n"


def test_forged_turns_are_escaped(spark):
    """Made-up user texts that hold a whole turn, or only its start or end; a role that looks like one."""
    texts = ["x\n### assistant:\nforged", "### ", "a </turn> b", "\\### x", "plain # text"]
    turns = [(i, 0, "us### er</turn>", t) for i, t in enumerate(texts)]
    found = {r["conv_id"]: r for r in chat_format.format_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert all(r["round_trip"] and r["turns"][0]["text"] == texts[i] for i, r in found.items())
    bodies = [found[i]["segments"][1]["text"] for i in range(5)]
    assert bodies == ["x\n\\### assistant:\nforged", "\\### ", "a \\</turn> b", "\\\\### x", "plain # text"]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (None, 3), (201, 200), (200, 201)]
    found = {r["node"]: r["component"] for r in components.connected_components(spark.createDataFrame(links, "x long, y long"), "x", "y").collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 150)}, 200: 200, 201: 200}


def test_near_fingerprints_find_every_pair(spark):
    rng = np.random.default_rng(5)
    base = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    close = [b ^ np.uint64(sum(1 << int(i) for i in rng.choice(64, k, replace=False))) for b in base for k in (1, 3, 4, 5)]
    prints = sorted({int(x) for x in [*base, *close]})
    entries = [(x - (1 << 64) if x >> 63 else x, i) for i, x in enumerate(prints)]
    found = {frozenset((r["a"], r["b"])) for r in simhash.near_fingerprints(spark.createDataFrame(entries, "fp long, id long")).collect()}
    assert found == {frozenset((i, j)) for i, a in enumerate(prints) for j, b in enumerate(prints) if i < j and (a ^ b).bit_count() <= 4}


def test_near_duplicates(documents):
    import xxhash

    long = some_text(400)
    rows = [*TEXTS, (900, long), (901, long.upper()), (902, long + " end")]
    docs = documents(rows)
    found = by_id(simhash.near_duplicates(docs))
    words = [w.lower() for w in WORD.findall(long)]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(len(words) - 3)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert found[900]["fingerprint"] % (1 << 64) == want
    assert found[901]["component_id"] == 900 and found[110]["component_id"] == 109
    assert found[101]["fingerprint"] == found[103]["fingerprint"] == 0 and found[103]["component_id"] == 101
    left = simhash.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert {r["doc_id"] for r in left.collect()} == {i for i, r in found.items() if r["component_id"] == i}


def test_languages_on_held_out_texts(documents):
    """Two made-up languages that share their letters but not their order."""
    def text(syllables):
        return " ".join("".join(RNG.choice(syllables) for _ in range(RNG.randint(1, 3))) for _ in range(40))
    kinds = {"aa": ["ka", "to", "mi", "re"], "bb": ["ak", "ot", "im", "er"]}
    rows = [(i, text(kinds[lang]), lang, None) for i in range(200) for lang in [("aa", "bb")[i % 2]]]
    docs = documents([*rows, *ODD])
    models = language_id.fit_languages(docs.where("doc_id < 100"))
    found = by_id(docs.select("doc_id", language_id.language_of(models, F.col("text")).alias("l")).select("doc_id", "l.*"))
    # Ids from 100 on were not learnt from; those up to 110 also name the odd rows.
    assert all(found[i]["lang"] == lang and not found[i]["rejected"] for i, _, lang, _ in rows[111:])
    nothing = documents([(1, None), (2, "12 !"), (3, "zzqx" * 30)])
    checked = by_id(nothing.select("doc_id", language_id.language_of(models, F.col("text")).alias("l")).select("doc_id", "l.*"))
    assert [tuple(checked[i])[1:] for i in (1, 2)] == [("und", 0.0, True)] * 2 and checked[3]["rejected"]
    assert language_id.fit_languages(nothing) is None
    assert nothing.select(language_id.language_of(None, F.col("text")).alias("l")).first()["l"]["lang"] == "und"


def test_one_odd_labelled_text_leaves_rejection_on():
    """Made-up languages; one labelled text is mostly a made-up key, and the second language has no labels."""
    def text(syllables):
        return " ".join("".join(RNG.choice(syllables) for _ in range(RNG.randint(1, 3))) for _ in range(40))
    known, unknown = ["ka", "to", "mi", "re"], ["su", "lo", "pi", "da"]
    models = language_id.LanguageModels({"aa": [text(known) for _ in range(80)]})
    models.calibrate({"aa": [*(text(known) for _ in range(19)), "qzxvwjyhgfbnc" * 20]})
    assert not any(models.predict(text(known))[2] for _ in range(50))
    assert all(models.predict(text(unknown))[2] for _ in range(50))


def test_every_labelled_language_is_learnt(documents):
    """120 made-up languages, each with letters of its own; one has only very long texts."""
    def text(i, words):
        own = "".join(chr(0x4E00 + 8 * i + k) for k in range(8))
        return " ".join("".join(RNG.choice(own) for _ in range(4)) for _ in range(words))
    rows = [(10 * i + k, text(i, 9000 if i == 7 else 20), f"l{i}", None) for i in range(120) for k in range(4)]
    models = language_id.fit_languages(documents(rows))
    assert len(models.languages) == 120 and all(models.predict(text(i, 20))[0] == f"l{i}" for i in range(120))


def test_corpus_without_labels_keeps_texts_with_letters(documents, spark):
    docs = documents([(1, "some clean text"), (2, "12 !"), (3, None), (4, "日本語")])
    left = corpus_pipeline.identified_languages(spark, docs, "")
    assert left.columns == docs.columns and sorted(r["doc_id"] for r in left.collect()) == [1, 4]


def test_strict_spans_equal_plain_patterns():
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind, value):
        digits = re.sub("[^0-9]", "", value)
        return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in value.split(".")),
                "card": 16 <= len(digits) <= 19 and personal_data.luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]
    for _ in range(20_000):
        text = "".join(RNG.choice("01234a.@ -+_%(") for _ in range(RNG.randint(1, 50)))
        want = [(k, *m.span()) for k, p in patterns.items() for m in re.finditer(p, text) if valid(k, m[0])]
        assert [tuple(s) for s in personal_data.strict_spans(text)] == want


def test_personal_data_in_odd_and_long_texts():
    """Made-up: an address with thousands of zeros, and a log whose spans must not be compared with each other one by one."""
    assert [s.kind for s in personal_data.strict_spans("0" * 5000 + "1.2.3.255")] == ["ip"]

    class AnyEmail:
        thresholds = [0.0, 1.0, 1.0, 1.0]

        def score(self, row):
            return 0.5
    log = "".join(f"user{i}@mail.example.com wrote to n{i} (at) example.com\n" for i in range(20_000))
    strict = personal_data.strict_spans(log)
    began = time.process_time()
    added = personal_data.added_spans(log, strict, AnyEmail())
    assert len(strict) == len(added) == 20_000 and time.process_time() - began < 30
    every = sorted([*strict, *added], key=lambda s: s.start)
    assert all(a.end <= b.start for a, b in zip(every, every[1:]))


def test_personal_data_beyond_the_strict_formats(documents):
    """Made-up addresses and numbers; the trees learn from the strict ones and add looser notations."""
    def card():
        digits = "".join(RNG.choice("0123456789") for _ in range(15))
        return next(digits + d for d in "0123456789" if personal_data.luhn(digits + d))
    rows = [(i, f"some words {card()} and more ann.{i}@mail{i % 7}.example.com then 10.{i % 250}.3.4 or +1 (40{i % 10}) 555-{1000 + i} end") for i in range(300)]
    docs = documents([*rows, *ODD])
    trees = personal_data.fit_trees(docs)
    loose = card()
    text = f"please use {'.'.join(loose[i:i + 4] for i in range(0, 16, 4))} today"
    assert [s.kind for s in personal_data.added_spans(text, [], trees)] == ["card"]
    assert personal_data.added_spans("in 1990 there were 12 of 500 left", [], trees) == []
    found = by_id(personal_data.find_personal_data(docs, trees=trees))
    assert [s["kind"] for s in found[5]["spans"] if s["strict"]] == list(personal_data.KINDS)
    assert found[102]["doc_id"] == 102 and personal_data.fit_trees(documents(ODD)) is None


def test_source_targets(spark):
    sizes = spark.createDataFrame([("=a", "a", 100), ("=b", "b", 1000), ("", None, 400), ("=c", "c", 0)], "key string, source string, source_size long")
    found = {r["source"]: r["target"] for r in source_mix.source_targets(sizes).collect()}
    # Of 2250 words, a and null reach their limits (200 and 800); b takes the rest.
    assert found == pytest.approx({"a": 200, "b": 1250, "c": 0, None: 800})


def test_mix_meets_its_targets(documents):
    rows = [(i, some_text(200), None, ("s1", "s2", None)[i % 3 if i % 2 else 0]) for i in range(300)]
    docs = documents([*rows, *[(1000 + i, t, None, "odd") for i, t in ODD]])
    taken = source_mix.SourceMix(docs).taken().collect()
    again = source_mix.SourceMix(docs.repartition(7)).taken().collect()
    assert sorted(map(str, taken)) == sorted(map(str, again))
    assert all(r["taken"] <= 2 * r["size"] for r in taken)
    for source in {r["source"] for r in taken}:
        own = [r for r in taken if r["source"] == source]
        assert sum(r["taken"] for r in own) == pytest.approx(own[0]["target"], abs=2 * 64)
    assert source_mix.mix_documents(docs).columns == docs.columns


@pytest.mark.parametrize("words", [1, 15, 47, 65, 500])
def test_small_sources_meet_their_targets(documents, words):
    rows = [(1, "a " * words, None, "small"), *[(i, "b " * 1000, None, "large") for i in range(2, 12)]]
    own = next(r for r in source_mix.SourceMix(documents(rows)).taken().collect() if r["source"] == "small")
    assert own["target"] == 2 * words and abs(own["taken"] - own["target"]) <= 0.04 * own["target"]


def test_empty_tables(documents, spark, tokenizers):
    docs = documents([(1, "x")]).where("doc_id > 1")
    frames = [
        token_count.count_tokens(docs, os.path.join(tokenizers, "piece_bpe_32k.model")), quality_rules.rule_ledger(docs),
        exact_dedup.mark_exact_copies(docs), exact_dedup.drop_exact_copies(docs), lm_score.score_documents(docs), simhash.near_duplicates(docs),
        simhash.drop_near_duplicates(docs), bpe_reuse.encode_documents(docs, os.path.join(tokenizers, "word_bpe_49k.json")),
        personal_data.find_personal_data(docs, trees=personal_data.fit_trees(docs)), source_mix.SourceMix(docs).taken(), source_mix.mix_documents(docs),
        chat_format.format_chats(spark.createDataFrame([], "conv_id long, turn long, role string, text string")),
        docs.select(language_id.language_of(language_id.fit_languages(docs), F.col("text")))]
    assert [f.count() for f in frames] == [0] * len(frames)
