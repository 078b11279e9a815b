"""The operators applied to the landed tables, one function per job.

Each takes ``(spark, folder)``; the folder holds the tables ``documents``,
``labels``, ``embeddings`` and ``conversations`` as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_path
from ..sources.tables import materialize, read_table
from . import (
    bpe_reuse,
    chat_format,
    exact_dedup,
    filter_audit,
    language_id,
    line_dedup,
    lm_score,
    personal_data,
    quality_rules,
    simhash,
    source_mix,
    token_count,
    vector_codes,
)

#: Texts with more tokens than this do not fit the context of the models they are meant for.
CONTEXT_TOKENS = 4096


def _tokenizer(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context."""
    counts = token_count.count_tokens(read_table(spark, base, "documents"), _tokenizer(tokenizers, "piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Measurements, failed rules and the verdict of the current policy for every document."""
    ledger = quality_rules.rule_ledger(read_table(spark, base, "documents"))
    verdict = quality_rules.apply_policy(ledger, max(quality_rules.POLICIES))
    base_mask = quality_rules.rule_mask(quality_rules.POLICIES[1])
    return verdict.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                          (F.col("failed").bitwiseAND(F.lit(base_mask)) != 0).alias("base_failed"), "kept",
                          "n_lines", "failed", "policy")


def document_copies(spark: SparkSession, base: str) -> DataFrame:
    """For every document the row that stays of its group of equal texts."""
    return exact_dedup.mark_exact_copies(read_table(spark, base, "documents"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Digests of every formatted conversation, read back from the formatted text."""
    chats = chat_format.format_chats(conversations)
    turns, loss = chat_format.turns_text(F.col("turns")), chat_format.loss_text(F.col("segments"))
    return (chats.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
                         loss.alias("loss"), F.length("formatted").cast("long").alias("formatted_chars"), "round_trip")
            .select("conv_id", "n_turns", "turns_sha256", F.length("loss").cast("long").alias("loss_chars"),
                    F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars", "round_trip"))


def source_mixture(spark: SparkSession, base: str) -> DataFrame:
    """Words that the mix takes of every document, beside its source's size and target."""
    taken = source_mix.SourceMix(read_table(spark, base, "documents")).taken()
    return taken.select("doc_id", "size", "source_size", "target", "taken", "source")


def document_fluency(spark: SparkSession, base: str) -> DataFrame:
    """Language-model score of every document under the counts of the whole corpus."""
    return lm_score.score_documents(read_table(spark, base, "documents"))


def document_near_copies(spark: SparkSession, base: str) -> DataFrame:
    """SimHash fingerprint and group of near-duplicates of every document."""
    found = simhash.near_duplicates(read_table(spark, base, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document; a third of the ids is held out of the training."""
    docs = read_table(spark, base, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    models = language_id.fit_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.language_of(models, F.col("text")).alias("l"))
    return found.select("doc_id", "held_out", F.col("l.lang").alias("lang_pred"), "l.score", "l.rejected")


def document_token_ids(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of the token ids and of the decoded text of every document."""
    encoded = bpe_reuse.encode_documents(read_table(spark, base, "documents"), _tokenizer(tokenizers, "word_bpe_49k.json"))
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in every document: counts of the strict spans, and all spans as ``kind:start:end``."""
    docs = read_table(spark, base, "documents")
    found = personal_data.find_personal_data(docs, trees=personal_data.fit_trees(docs))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    strict = F.filter("spans", lambda s: s["strict"])

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["strict"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}")
    counts = [number(kind) for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(written(strict), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def filter_interactions(spark: SparkSession, base: str) -> DataFrame:
    """What each quality filter removes per language, under every order of the filters."""
    return filter_audit.audit_filters(read_table(spark, base, "documents"), read_table(spark, base, "labels"))


def document_shared_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines of every document, those dropped because other documents share them, and a digest of what stays."""
    left = line_dedup.drop_shared_lines(read_table(spark, base, "documents"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def embedding_codes(spark: SparkSession, base: str) -> DataFrame:
    """Code and error of every embedding, the error of all embeddings with its label, and a digest of the codebooks."""
    coded, books = vector_codes.compress(read_table(spark, base, "embeddings"))
    errors = coded.select("vec_id", "label", F.array_join(F.transform("entries", lambda e: F.lpad(F.lower(F.hex(e)), 2, "0")), "").alias("code"),
                          F.aggregate("distances", F.lit(0).cast("long"), lambda total, d: total + d).alias("error"))
    # Written, so that the join shuffles both of its sides and a label with much of the table can be split.
    by_label = materialize(errors.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")), run_path(spark, "label-errors"))
    return errors.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books.digest() if books else None).cast("string").alias("codebooks_sha256"))
