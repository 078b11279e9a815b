"""Token counts of whole texts under a sentencepiece BPE model.

No piece of such a model holds a space or a line end after any other
character, so tokens never cross from one pre-token to the next: a line
end, or a run of spaces, with the characters up to the next of either.
Counting is then a lookup per pre-token in two tiers, inside the task that
read the text: a broadcast table of the lengths of the corpus's frequent
pre-tokens, and a bounded cache of each Python worker for what the library
has encoded since.  Pre-tokens are never shuffled.

Null and empty texts have no tokens.  Rows are independent: repeated ids
give repeated rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import text_of

PRE_TOKEN = re.compile(r"\n[^ \n]*| +[^ \n]*")
SPACE_SIGN = "▁"

#: Words are dealt into groups; each has so many words in the broadcast table, and its sketches track so many.
#: Both bound memory only, never results.
GROUPS, FREQUENT, TRACKED = 64, 200, 1000
#: Longer words are left to the worker caches, so the table stays below GROUPS * FREQUENT * (LONGEST + overhead) bytes.
LONGEST = 40
#: Entries at which a worker's cache starts anew.
CACHE_ENTRIES = 300_000


def load_model(content: bytes):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=content)


def pre_token_lengths(model, pre_tokens: list[str]) -> list[int]:
    """Tokens of each pre-token as it counts inside a text.

    The library puts a space before what it encodes.  That space stands for
    the pre-token's first one, or is one token more before a line end.
    """
    asked = [p if p[0] == "\n" else p[1:] for p in pre_tokens]
    return [1 if p == " " else len(ids) - (p[0] == "\n")
            for p, ids in zip(pre_tokens, model.encode(asked, num_threads=1))]


def frequent_words(docs: DataFrame, text_col: str = "text") -> list[str]:
    """The most frequent words between spaces, from sketches that tasks build and merge."""
    words = docs.select(F.explode(F.split(text_of(text_col), "[ \n]")).alias("word")).where(
        F.length("word").between(1, LONGEST))
    top = words.groupBy(F.pmod(F.xxhash64("word"), F.lit(GROUPS)).alias("group")).agg(
        F.expr(f"approx_top_k(word, {FREQUENT}, {TRACKED})").alias("top")).select(F.explode("top.item").alias("word"))
    return [r.word for r in top.collect()]


def count_tokens(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, n_bytes (UTF-8) and n_tokens of every whole text."""
    spark = docs.sparkSession.sparkContext
    with open(model_path, "rb") as f:
        content = f.read()
    known = [" " + w for w in frequent_words(docs, text_col) if SPACE_SIGN not in w]
    lengths = pre_token_lengths(load_model(content), known) if known else []
    shared = spark.broadcast((content, dict(zip(known, lengths))))

    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        content, frequent = shared.value
        model = load_model(content)
        cache: dict[str, int] = {}

        def total(text: str) -> int:
            if not text:
                return 0
            pre_tokens = PRE_TOKEN.findall(" " + text.replace(SPACE_SIGN, " "))
            rare = [p for p in pre_tokens if p not in frequent]
            new = [p for p in set(rare) if p not in cache]
            if new:
                if len(cache) + len(new) > CACHE_ENTRIES:
                    cache.clear()
                    new = list(set(rare))
                cache.update(zip(new, pre_token_lengths(model, new)))
            known = sum(n for n in map(frequent.get, pre_tokens) if n)
            return known + sum(map(cache.__getitem__, rare))

        for texts in batches:
            yield texts.map(total).astype("int64")

    tokens = F.pandas_udf(count, "long")
    return docs.select(F.col(id_col).alias("doc_id"), text_of(text_col).alias("text")).select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), tokens("text").alias("n_tokens"))
