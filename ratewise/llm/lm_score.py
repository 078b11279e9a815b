"""Fluency of documents under a bigram model of the whole corpus, with stupid backoff.

The score of a word is f(previous, word) / f(previous) where that pair
occurs at least ``MIN_COUNT`` times in the corpus, else 0.4 * f(word) / N.
Pairs seen once are left out, as they only memorise the text that holds
them.  Every word of the corpus counts as itself, however rare.

Every document contributes its pairs, a row for each.  The most frequent
words have ids, and their counts are broadcast; pairs of two such words are
partitioned by pair.  A rare word stands as its hash, and all pairs that
hold it meet in its own partition, where both the word and its pairs are
counted.  A pair of two rare words goes to both partitions: one knows
f(previous), the other f(word), and the pair's count tells both which of the
two scores it.  Pairs of the very commonest words, which would overload
single partitions, are few enough to be counted ahead and broadcast.

Null and empty texts have no words and no score.  Rows that repeat an id
are scored as one document.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import run_path
from ..sources.tables import materialize
from .words import text_of

BACKOFF = 0.4
MIN_COUNT = 2
#: Words with an id of their own, and the longest of them in bytes: both bound the broadcast vocabulary.
VOCABULARY, LONGEST = 50_000, 64
#: Pairs among this many commonest words are counted ahead.
COMMON = 1024
_SHIFT = 32
#: Stands for the neighbour that the first and the last word of a text lack.
_EDGE = 1 << 31
#: Texts that a worker takes at once, and different words that it counts before it hands them on.
_TEXTS, _WORDS = 500, 200_000


class WordIds(dict):
    """Ids of the vocabulary; any other word gets a negative 62-bit hash."""

    def __missing__(self, word: bytes) -> int:
        return ~(xxhash.xxh64_intdigest(word) >> 2)


def text_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[list[bytes]]]]:
    """Parts of the batches with the words of their texts; ``bytes.split`` cuts at the six ASCII white-space characters."""
    for batch in batches:
        for start in range(0, batch.num_rows, _TEXTS):
            part = batch.slice(start, _TEXTS)
            yield part, [text.split() for text in part.column("text").to_pylist()]


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()

    def counted() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])
    for _, words in text_slices(batches):
        counts.update(chain.from_iterable(words))
        if len(counts) > _WORDS:
            yield counted()
            counts.clear()
    yield counted()


def vocabulary(docs: DataFrame, text_col: str = "text") -> tuple[WordIds, np.ndarray, int]:
    """Ids of the most frequent words, from 0 in order of frequency, the count of each id, and the number of all words."""
    texts = docs.select(text_of(text_col).cast("binary").alias("text"))
    words = texts.mapInArrow(count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("count"))
    counts = materialize(words, run_path(docs.sparkSession, "word-counts"))
    # Bands of similar counts tell from which count on the vocabulary is full, so tasks return few other words.
    bands = counts.groupBy(F.floor(8 * F.log2("count")).alias("band")).agg(
        F.count_if(F.length("word") <= LONGEST).alias("words"), F.sum("count").alias("total"), F.min("count").alias("least")).orderBy(F.desc("band")).collect()
    reached = np.cumsum([r["words"] for r in bands])
    least = next((r["least"] for r, n in zip(bands, reached) if n >= VOCABULARY), 1)
    top = counts.where((F.length("word") <= LONGEST) & (F.col("count") >= least)).orderBy(F.desc("count"), "word").limit(VOCABULARY).collect()
    return WordIds((bytes(r["word"]), i) for i, r in enumerate(top)), np.array([r["count"] for r in top], dtype=np.int64), sum(r["total"] for r in bands)


def neighbours(words: list[list[bytes]], ids: WordIds) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index of the text, left and right word of all pairs, with an edge before and after every text."""
    sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    row = np.full(sizes.sum() + len(words) + 1, _EDGE, dtype=np.int64)
    inside = np.ones(len(row), dtype=bool)
    inside[np.append(0, np.cumsum(sizes + 1))] = False
    row[inside] = np.fromiter(map(ids.__getitem__, chain.from_iterable(words)), dtype=np.int64, count=sizes.sum())
    return np.repeat(np.arange(len(words)), sizes + 1), row[:-1], row[1:]


def both_common(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left >= 0) & (left < COMMON) & (right >= 0) & (right < COMMON)


def common_pairs(docs: DataFrame, shared, text_col: str = "text") -> np.ndarray:
    """Corpus counts of all pairs among the commonest words, as a COMMON by COMMON table."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COMMON * COMMON, dtype=np.int64)
        for _, words in text_slices(batches):
            _, left, right = neighbours(words, shared.value)
            both = both_common(left, right)
            total += np.bincount(left[both] * COMMON + right[both], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["pair", "n"])

    rows = docs.select(text_of(text_col).cast("binary").alias("text")).mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    table = np.zeros(COMMON * COMMON, dtype=np.int64)
    found = rows.toArrow()
    table[found["pair"].to_numpy()] = found["n"].to_numpy()
    return table.reshape(COMMON, COMMON)


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, n_words, log10_score (sum over the words), mean_log10 and perplexity of every document."""
    spark = docs.sparkSession
    ids, counts, words_total = vocabulary(docs, text_col)
    log_count = np.log10(counts)
    log_total = float(np.log10(max(words_total, 1)))
    shared = spark.sparkContext.broadcast(ids)
    pairs = common_pairs(docs, shared, text_col)
    known = len(counts[:COMMON])
    common = np.full((COMMON, COMMON), np.nan)
    unigram = log_count - log_total
    common[:known, :known] = np.where(
        pairs[:known, :known] >= MIN_COUNT,
        np.log10(np.maximum(pairs[:known, :known], 1)) - log_count[:known, None],
        np.log10(BACKOFF) + unigram[None, :known])
    tables = spark.sparkContext.broadcast((common, unigram))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each text with the score of its common pairs and of a first word with an id, and one for each other pair.

        Two words with ids share one key and have neighbour 0.  Otherwise the
        key is the rare word, and the neighbour's lowest bit tells whether it
        stands before (1) or after (0) it.
        """
        common, unigram = tables.value
        for part, words in text_slices(batches):
            text, left, right = neighbours(words, shared.value)
            both = both_common(left, right)
            first = (left == _EDGE) & (right >= 0) & (right != _EDGE)
            score = np.bincount(text[both], common[left[both], right[both]], len(words)) + np.bincount(text[first], unigram[right[first]], len(words))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.nulls(len(words), pa.int64()), pa.nulls(len(words), pa.int64()),
                 pa.array([len(w) for w in words], pa.int64()), pa.array(score.astype(float))], names)
            known = (left >= 0) & (right >= 0) & (left != _EDGE) & (right != _EDGE) & ~both
            before, after = right < 0, left < 0
            at = np.concatenate([text[known], text[after], text[before]])
            keys = np.concatenate([left[known] << _SHIFT | right[known], left[after], right[before]])
            beside = np.concatenate([np.zeros(known.sum(), np.int64), right[after] << 1, left[before] << 1 | 1])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(at)), pa.array(keys), pa.array(beside), pa.nulls(len(at), pa.int64()), pa.nulls(len(at), pa.float64())], names)

    names = ["doc_id", "key", "neighbour", "n_words", "score"]
    texts = docs.select(F.col(id_col).alias("doc_id"), text_of(text_col).cast("binary").alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    rows = texts.mapInArrow(split, f"doc_id {id_type}, key long, neighbour long, n_words long, score double")
    # The row of a text itself only passes through, so it may go anywhere.
    spread = rows.withColumn("key", F.coalesce("key", F.xxhash64("doc_id"))).repartition("key")
    follows = F.col("neighbour").bitwiseAND(F.lit(1)) == 0
    # Every occurrence of a rare word has one neighbour after it, so these add up to the word's count.
    counted = spread.withColumn("f", F.count("*").over(Window.partitionBy("key", "neighbour"))).withColumn(
        "f_key", F.count_if(follows).over(Window.partitionBy("key")))

    seen, rare, other = F.col("f") >= MIN_COUNT, F.col("key") < 0, F.shiftright("neighbour", 1)
    # A seen pair is divided by the count of its left word, any other takes that of its right word.
    of_pair = F.when(seen, F.shiftright("key", _SHIFT)).otherwise(F.col("key").bitwiseAND(F.lit((1 << _SHIFT) - 1)))
    needed = counted.withColumns({"own": rare & (seen == follows), "id": F.when(~rare, of_pair).when(seen != follows, other)})
    logs = F.broadcast(spark.createDataFrame(pd.DataFrame({"id": np.arange(len(counts)), "log_f": log_count}), "id long, log_f double"))
    log_word = F.when(F.col("own"), F.log10("f_key")).otherwise(F.col("log_f"))
    each = F.when(rare & (other == _EDGE), F.when(~follows, F.log10("f_key") - log_total)).when(
        seen, F.log10("f") - log_word).otherwise(F.lit(float(np.log10(BACKOFF)) - log_total) + log_word)
    # Without a count the pair is scored in the partition of its other word.
    scored = needed.join(logs, "id", "left").withColumn("score", F.coalesce("score", F.when(F.col("neighbour").isNotNull(), each)))
    summed = scored.groupBy("doc_id").agg(F.sum("n_words").alias("n_words"), F.sum("score").alias("total"))
    mean = F.when(F.col("n_words") > 0, F.col("total") / F.col("n_words"))
    return summed.select("doc_id", "n_words", F.when(F.col("n_words") > 0, F.col("total")).alias("log10_score"),
                         mean.alias("mean_log10"), F.pow(F.lit(10.0), -mean).alias("perplexity"))
