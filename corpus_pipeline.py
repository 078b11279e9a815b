"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage is a name and a function of ``(spark, docs, sf_dir)``.  ``run``
writes what a stage returns as Parquet below ``spark.checkpoint.dir`` and
hands the table to the next stage, so a lost executor costs at most one
stage's work.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm import bpe_reuse, exact_dedup, language_id, simhash, source_mix
from ratewise.session import run_path
from ratewise.sources.tables import materialize, read_table


def identified_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones show; without labels, all documents that have letters."""
    models = language_id.fit_languages(docs)
    if models is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), language_id.language_of(models, docs["text"]).alias("language"))
    return found.where(~F.col("language.rejected")).select("row.*")


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id."""
    return simhash.drop_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return source_mix.mix_documents(docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with their number."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    ids = bpe_reuse.encode_documents(docs, path)
    return ids.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("language_id", identified_languages),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("source_mix", mixed_sources),
    ("bpe_encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    folder = run_path(spark, "corpus")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs
