"""Quality rules over documents, kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps the measurements and one bit per
failed rule, so a policy is a bit mask: changing it, or asking what one rule alone removes, reads
the small ledger and never the texts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.llm.columns import boxed, let, words

SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Rule:
    """`failed` is a condition over the measurements; null counts as passed."""

    name: str
    failed: str


#: A rule's place in this list is its bit in the ledger: append new rules, never reorder.
RULES = (
    Rule("few_words", "n_words < 50"),
    Rule("repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    Rule("symbols", "10 * n_symbols > n_words"),
    Rule("duplicate_lines", "2 * n_dup_lines > n_lines"),
    Rule("word_length", "word_chars < 2 * n_words OR word_chars > 15 * n_words"),
    Rule("capitals", "10 * n_capitals > 3 * word_chars"),
)

#: Rules that reject a document, by policy version.
POLICIES = {
    "base": ("few_words", "repeated_phrases"),
    "v1": tuple(rule.name for rule in RULES),
}


def _repeated_words(tokens: Column) -> Column:
    """Words that lie in a three-word window found at least twice in the text, its first place included."""
    windows = F.transform(F.slice(tokens, 1, F.greatest(F.size(tokens) - 2, F.lit(0))), lambda w, i: F.xxhash64(w, tokens[i + 1], tokens[i + 2]))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda at, i: F.least(F.coalesce(F.get(starts, i + 1) - at, F.lit(3)), F.lit(3)))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeated_starts(pairs: Column) -> Column:
        repeated = F.filter(pairs, lambda p, i: (p["h"] == F.get(pairs, i - 1)["h"]) | F.coalesce(p["h"] == F.get(pairs, i + 1)["h"], F.lit(False)))
        return F.sort_array(F.transform(repeated, lambda p: p["at"]))

    def count(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(let(let(pairs, repeated_starts), covered))

    return let(windows, count)


def _measured(text: Column) -> Column:
    """All measurements of one text, as one struct; a null text measures as an empty one."""
    text = F.coalesce(text, F.lit(""))

    def kept(keep: str) -> Column:
        return F.length(F.regexp_replace(text, f"[^{keep}]+", "")).cast("long")

    def measure(tokens: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \\t-\\r]"))
        return F.struct(
            F.size(tokens).cast("long").alias("n_words"),
            F.length(F.array_join(tokens, "")).cast("long").alias("word_chars"),
            kept(SYMBOLS).alias("n_symbols"),
            let(lines, lambda found: F.struct(F.size(found).cast("long").alias("n"), (F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("dup"))).alias("lines"),
            _repeated_words(tokens).cast("long").alias("n_repeat_words"),
            kept("\\p{Lu}").alias("n_capitals"),
        )

    return let(words(text), measure)


def rule_ledger(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per row of `docs`: the struct `row` with its columns, the measurements, and `failures` with a bit per failed rule.

    Repeated rows stay repeated, and each gets the same ledger entry. Null, empty and blank texts have
    no words and so fail `few_words`. Columns of `docs` keep their names inside `row` and can't clash.
    """
    measured = boxed(docs).withColumn("m", _measured(F.col(f"row.`{text}`")))
    flat = measured.select(
        "row", "m.n_words", "m.word_chars", "m.n_symbols", F.col("m.lines.n").alias("n_lines"), F.col("m.lines.dup").alias("n_dup_lines"), "m.n_repeat_words", "m.n_capitals"
    )
    bits = [F.when(F.expr(rule.failed), F.lit(1 << k)).otherwise(F.lit(0)).cast("long") for k, rule in enumerate(rules)]
    return flat.withColumn("failures", reduce(lambda a, b: a.bitwiseOR(b), bits))


def mask(names: tuple[str, ...], rules: tuple[Rule, ...] = RULES) -> int:
    """The bits of the named rules. An unknown name is an error."""
    places = {rule.name: k for k, rule in enumerate(rules)}
    return sum(1 << places[name] for name in set(names))


def passes(names: tuple[str, ...], rules: tuple[Rule, ...] = RULES) -> Column:
    """Whether a ledger row passes all the named rules."""
    return F.col("failures").bitwiseAND(F.lit(mask(names, rules)).cast("long")) == 0


def ablation(ledger: DataFrame, names: tuple[str, ...], rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that only it rejects, which return if it is dropped.

    Counts are taken per combination of bits first, so at most 2^rules rows are shuffled from each task.
    An empty ledger gives zeros.
    """
    combos = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(mask(names, rules)).cast("long")).alias("bits")).count()
    sums = [
        F.struct(
            F.lit(name).alias("rule"),
            F.coalesce(F.sum(F.when(F.col("bits").bitwiseAND(F.lit(bit).cast("long")) != 0, F.col("count"))), F.lit(0)).alias("failed"),
            F.coalesce(F.sum(F.when(F.col("bits") == bit, F.col("count"))), F.lit(0)).alias("failed_alone"),
        )
        for name in names
        for bit in [mask((name,), rules)]
    ]
    return combos.agg(F.array(*sums).alias("rules")).select(F.inline("rules"))
