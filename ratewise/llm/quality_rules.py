"""Quality rules as a ledger of failure bits.

Each text is measured once and every rule is evaluated once on the
measurements; the ledger stores the measurements and one failure bit per
rule.  A policy is a versioned set of rules, that is a bit mask, so that
applying another version or asking what a rule costs (``rule_ablation``)
is bitwise work on the ledger and never reads the texts again.

Null and empty texts have no words and all measurements zero; they fail
``few_words``.  Rows are independent: repeated ids give repeated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import SPACE_CLASS, SPACES, text_of, word_array

SYMBOLS = "#*$%&|<>"

#: Rules in the order of their bits; a bit keeps its meaning, new rules go to the end.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "5 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
}

#: Version of a policy -> the rules that it enforces.
POLICIES: dict[int, tuple[str, ...]] = {
    1: ("few_words", "repeated_phrases"),
    2: ("few_words", "repeated_phrases", "many_symbols", "repeated_lines", "odd_word_length"),
}


def rule_mask(rules: tuple[str, ...]) -> int:
    names = list(RULES)
    return sum(1 << names.index(r) for r in rules)


def _repeat_words() -> Column:
    """Words inside 3-word windows that occur at least twice, from ``windows`` sorted by (hash, position).

    Neighbours with equal hashes are repeats; each repeated window then
    adds the words that the window before it has not covered yet.
    """
    return F.expr("""
        aggregate(
          sort_array(transform(
            filter(sequence(0, size(windows) - 1), i ->
              (i > 0 AND windows[i].h = windows[greatest(i - 1, 0)].h)
              OR (i < size(windows) - 1 AND windows[i].h = windows[least(i + 1, size(windows) - 1)].h)),
            i -> windows[i].p)),
          named_struct('total', 0L, 'last', -3),
          (a, p) -> named_struct('total', a.total + least(3, p - a.last), 'last', p),
          a -> a.total)""")


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and the measurements of each whole text, without any Python."""
    text = text_of(text_col)
    staged = docs.select(
        F.col(id_col).alias("doc_id"),
        word_array(text).alias("words"),
        F.translate(text, SPACES, "").alias("solid"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(rf"[^{SPACE_CLASS}]")).alias("lines"))
    hashed = staged.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length("solid").cast("long").alias("word_chars"),
        (F.length("solid") - F.length(F.translate("solid", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr("""CASE WHEN size(words) > 3 THEN transform(sequence(0, size(words) - 3),
                    i -> xxhash64(words[i], words[i + 1], words[i + 2])) END""").alias("hashes"))
    # Most texts repeat no window, which a hash set tells without a sort.
    windows = hashed.withColumn("windows", F.expr("""
        CASE WHEN size(array_distinct(hashes)) < size(hashes)
             THEN sort_array(transform(hashes, (h, p) -> named_struct('h', h, 'p', p))) END""")).drop("hashes")
    return windows.withColumn("n_repeat_words", F.when(F.col("windows").isNull(), F.lit(0).cast("long"))
                              .otherwise(_repeat_words())).drop("windows")


def rule_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The measurements and ``failed``: bit i is set where rule i of ``RULES`` fails."""
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES.values())]
    failed = bits[0]
    for b in bits[1:]:
        failed = failed.bitwiseOR(b)
    return measure(docs, id_col, text_col).withColumn("failed", failed.cast("long"))


def apply_policy(ledger: DataFrame, version: int) -> DataFrame:
    """Adds ``kept`` and ``policy`` for one version of the policy."""
    mask = F.lit(rule_mask(POLICIES[version]))
    return ledger.withColumns({"kept": F.col("failed").bitwiseAND(mask) == 0, "policy": F.lit(version)})


def rule_ablation(ledger: DataFrame, version: int) -> DataFrame:
    """Per rule of a policy: documents that fail it, and documents that only this rule removes.

    The ledger is first reduced to one count per distinct failure mask, of
    which there are at most 2 ** len(RULES).
    """
    rules = POLICIES[version]
    mask = rule_mask(rules)
    by_mask = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(mask)).alias("mask")).agg(F.count("*").alias("n"))
    each = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(rule_mask((r,))).alias("bit")) for r in rules]))
    return (by_mask.select("mask", "n", each.alias("r"))
            .groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(F.col("mask").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("failed"),
                 F.sum(F.when(F.col("mask") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("removed_only_by")))
