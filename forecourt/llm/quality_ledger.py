"""Quality rules as a ledger of failure bits.

All rules are evaluated once per document. The ledger keeps the measurements and
one bit per failed rule, so that a policy (a named, versioned set of rules) is a
bit mask: applying another version, or asking what each rule contributes, reads
the small ledger and no text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.tables import SPACE, text_or_empty

#: Rule name to the condition under which a document fails it. The place in this list is the bit.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
}


@dataclass(frozen=True)
class Policy:
    """A version of the rules that reject a document."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in self.rules)


BASE_POLICY = Policy("base", ("few_words", "repeated_words"))
FULL_POLICY = Policy("full-1", tuple(RULES))


def _bound(value: Column, use) -> Column:
    """use(value), with ``value`` computed once however often ``use`` mentions it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _repeat_words(words: Column) -> Column:
    """Words in three-word windows that occur twice or more, each word counted once."""
    size = F.size(words)
    def windows(hashes: Column) -> Column:
        pairs = F.zip_with(hashes, F.slice(hashes, 2, size), lambda a, b: F.xxhash64(a, b))
        return F.slice(F.zip_with(pairs, F.slice(hashes, 3, size), lambda ab, c: F.xxhash64(ab, c)), 1, size - 2)

    def covered(ordered: Column) -> Column:
        places = F.transform(
            ordered,
            lambda x, k: F.when((F.get(ordered, k - 1)["h"] == x["h"]) | (F.get(ordered, k + 1)["h"] == x["h"]), x["i"]),
        )
        firsts = F.filter(places, lambda i: i.isNotNull())
        return F.size(F.array_distinct(F.flatten(F.transform(firsts, lambda i: F.array(i, i + 1, i + 2)))))

    def repeated(hashes: Column) -> Column:
        placed = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        # most texts repeat no window, and need no sort
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(_bound(F.sort_array(placed), covered))

    return F.when(size < 4, 0).otherwise(
        _bound(_bound(F.transform(words, lambda w: F.xxhash64(w)), windows), repeated)
    )


def quality_ledger(docs: DataFrame) -> DataFrame:
    """doc_id, the measurements and ``failed``, the bits of all rules that the document fails.

    Words are runs of anything but white space. n_lines counts lines with a word, and
    n_dup_lines those equal to an earlier one. A NULL text has no words and so fails
    ``few_words``. Rows that repeat a doc_id are judged one by one.
    """
    text = text_or_empty()
    spaced = docs.select(
        "doc_id",
        text.alias("text"),
        F.filter(F.split(text, f"{SPACE}+"), lambda w: w != "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    measured = spaced.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.char_length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _bound(F.col("words"), _repeat_words).cast("long").alias("n_repeat_words"),
    )
    bits = [F.when(F.expr(rule), 1 << bit).otherwise(0) for bit, rule in enumerate(RULES.values())]
    return measured.withColumn("failed", sum(bits[1:], bits[0]).cast("long"))


def passes(policy: Policy) -> Column:
    """Whether a row of the ledger fails none of the policy's rules."""
    return F.col("failed").bitwiseAND(F.lit(policy.mask)) == 0


def ablation(ledger: DataFrame, policy: Policy) -> DataFrame:
    """For each rule of the policy: documents that fail it, and those that only it rejects.

    The second number is what the policy would let through without the rule.
    """
    bits = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(1 << list(RULES).index(r)).alias("bit")) for r in policy.rules)))
    patterns = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(policy.mask)).alias("failed")).agg(F.count("*").alias("n"))
    return (
        patterns.select("failed", "n", bits.alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_only_this_rule"),
        )
    )
