"""A ledger of quality rules: measure once, store failure bits, apply policies later.

``ledger`` evaluates every rule on every text in one pass without a shuffle and keeps the
measurements and one bit for each failed rule.  A policy is a named set of rules; applying
one, or asking what a rule does within one, needs only the stored bits.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.columns import bound

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Rule:
    """A rule fails a document when ``fails``, an SQL condition on the measurements, holds."""

    name: str
    fails: str


# The position of a rule is its bit in the ledger: append new rules, never reorder.
RULES = (
    Rule("few_words", "n_words < 50"),
    Rule("repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    Rule("repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    Rule("symbols", "100 * n_symbols > 20 * n_words"),
    Rule("exclamations", "100 * n_exclamations > 50 * n_words"),
    Rule("capitals", "100 * n_capitals > 60 * word_chars"),
    Rule("word_length", "word_chars > 100 * n_words"),
)

# Policies by version; documents that fail any of a policy's rules are rejected.
POLICIES = {
    "base": ("few_words", "repeated_phrases"),
    "v1": tuple(r.name for r in RULES),
}


def _repeated_words(words: Column) -> Column:
    """Words inside a three-word window that occurs at least twice in the text.

    Windows are hashed and sorted with their positions, so equal ones become neighbours;
    the positions of repeated windows, in order, tell how many words they cover together.
    """
    n = F.size(words)
    windows = F.transform(
        F.sequence(F.lit(0), n - 3),
        lambda i: F.struct(
            F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("at")
        ),
    )

    def starts(found: Column) -> Column:
        def same(i: Column, j: Column) -> Column:
            return F.coalesce(F.get(found, i)["h"] == F.get(found, j)["h"], F.lit(False))

        last = F.size(found) - 1
        repeated = F.filter(F.sequence(F.lit(0), last), lambda i: same(i, i + 1) | same(i, i - 1))
        return F.sort_array(F.transform(repeated, lambda i: F.get(found, i)["at"]))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - x, F.lit(3))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, x: total + x)

    total = bound(F.sort_array(windows), lambda found: bound(starts(found), covered))
    return F.when(n >= 3, total).otherwise(F.lit(0)).cast("long")


def ledger(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Measurements of every text and the bits of the rules that it fails.

    Returns ``key``, the measurements (all long: n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, n_lines, n_exclamations, n_capitals) and ``failed_rules``, a long whose
    bit i is set when ``RULES[i]`` fails.  A null text has no words, as an empty one.
    Repeated rows are measured each; other columns are ignored.
    """
    rows = docs.select(docs[key].alias(key), F.coalesce(docs[text], F.lit("")).alias("_text"))
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = rows.select(
        key,
        F.array_remove(F.split("_text", SPACES), "").alias("_words"),
        F.length(F.regexp_replace("_text", SPACES, "")).cast("long").alias("word_chars"),
        F.regexp_replace("_text", "[^!A-Z" + SYMBOLS + "]+", "").alias("_marks"),
        lines.alias("_lines"),
    )

    def left(removed: str) -> Column:
        return F.length(F.regexp_replace("_marks", removed, "")).cast("long")

    measured = split.select(
        key,
        F.size("_words").cast("long").alias("n_words"),
        "word_chars",
        left("[!A-Z]+").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("_words")).alias("n_repeat_words"),
        F.size("_lines").cast("long").alias("n_lines"),
        left("[^!]+").alias("n_exclamations"),
        left("[^A-Z]+").alias("n_capitals"),
    )
    bits = sum((F.when(F.expr(r.fails), F.lit(1 << i)).otherwise(F.lit(0)) for i, r in enumerate(RULES)), F.lit(0))
    return measured.withColumn("failed_rules", bits.cast("long"))


def mask(policy: str) -> int:
    """The bits of a policy's rules."""
    return sum(1 << i for i, r in enumerate(RULES) if r.name in POLICIES[policy])


def passes(policy: str) -> Column:
    """Whether a row of the ledger fails none of the policy's rules."""
    return F.col("failed_rules").bitwiseAND(F.lit(mask(policy))) == 0


def ablations(rows: DataFrame, policy: str = "v1") -> DataFrame:
    """What each rule of a policy does, from the ledger alone.

    Returns one row for each rule: ``rule``, ``n_failed`` (documents that fail it) and
    ``n_only`` (documents that the policy would keep without it).  Documents are first counted
    by their bits, so no more rows than combinations of rules are shuffled.
    """
    held = F.col("failed_rules").bitwiseAND(F.lit(mask(policy)))
    counts = rows.groupBy(held.alias("bits")).agg(F.count("*").alias("n"))
    sums = [
        F.struct(
            F.lit(r.name).alias("rule"),
            F.coalesce(F.sum(F.when(F.col("bits").bitwiseAND(F.lit(1 << i)) != 0, F.col("n"))), F.lit(0)).alias("n_failed"),
            F.coalesce(F.sum(F.when(F.col("bits") == (1 << i), F.col("n"))), F.lit(0)).alias("n_only"),
        )
        for i, r in enumerate(RULES)
        if r.name in POLICIES[policy]
    ]
    return counts.agg(F.array(*sums).alias("r")).select(F.inline("r"))


def judge(docs: DataFrame, policy: str = "v1") -> DataFrame:
    """The ledger with the verdict of the base rules and of a policy on top of them."""
    return ledger(docs).withColumns({"base_failed": ~passes("base"), "kept": passes("base") & passes(policy)})
