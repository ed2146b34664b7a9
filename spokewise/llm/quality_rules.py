"""Quality rules as a ledger of failure bits.

Reading the texts is the expensive part, so it is done once: the ledger holds each document's
measurements and one bit per rule. A policy is a mask over those bits. Applying one, comparing two
or asking what a rule is worth needs only the ledger. Everything here uses built-in functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)

from spokewise.llm.corpus import row_as_struct
from spokewise.llm.text_statistics import measure

# The condition under which a document fails each rule. A rule's place is its bit in stored ledgers,
# so new rules go at the end and a changed threshold is a new rule.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "repeated_lines": "100 * n_dup_lines > 40 * n_lines",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "odd_word_length": "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
    "few_letters": "100 * n_non_letters > 40 * word_chars",
    "shouting": "100 * n_capitals > 40 * (word_chars - n_non_letters)",
    "bullet_list": "100 * n_bullet_lines > 90 * n_lines",
    "unfinished_lines": "100 * n_finished_lines < 12 * n_lines",
    "many_digits": "100 * n_digits > 15 * word_chars",
    "too_long": "n_words > 100000",
}
RULE_BITS = {name: 1 << place for place, name in enumerate(RULES)}


def _fails_any(mask: Column | int) -> Column:
    return col("failures").bitwiseAND(mask) != 0


@dataclass(frozen=True)
class Policy:
    """A numbered choice of rules, all of which a document must pass."""

    version: int
    rules: tuple[str, ...]

    def __post_init__(self) -> None:
        if unknown := set(self.rules) - RULES.keys():
            raise ValueError(f"unknown rules: {sorted(unknown)}")

    @property
    def mask(self) -> int:
        """The bits of the policy's rules."""
        return sum(RULE_BITS[name] for name in set(self.rules))

    @property
    def keeps(self) -> Column:
        """Whether a ledger row passes."""
        return ~_fails_any(self.mask)


BASE = Policy(1, ("too_short", "repeated_phrases"))
STANDARD = Policy(
    2,
    (
        *BASE.rules,
        "repeated_lines",
        "many_symbols",
        "odd_word_length",
        "few_letters",
        "shouting",
        "bullet_list",
    ),
)
STRICT = Policy(3, (*STANDARD.rules, "unfinished_lines", "many_digits", "too_long"))


def compute_quality_metrics(docs: DataFrame, key: Column | str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: its ``key``, its measurements and the bits of its ``failures``.

    Texts are read whole, however long. A null or empty one measures 0 and fails ``too_short`` only.
    Null and repeated keys pass through, and other columns are ignored.
    """
    bits = (
        when(expr(RULES[name]), lit(bit).cast("long")).otherwise(0)
        for name, bit in RULE_BITS.items()
    )
    return measure(docs, key).withColumn("failures", reduce(Column.bitwiseOR, bits))


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Add the verdict ``kept``, the ``policy_version`` and, as ``reasons``, the policy's rules that failed."""
    failed = array(
        *(when(_fails_any(RULE_BITS[name]), name) for name in policy.rules)
    ).cast("array<string>")
    return ledger.withColumns(
        {
            "kept": policy.keeps,
            "policy_version": lit(policy.version),
            "reasons": array_compact(failed),
        }
    )


def filter_documents(docs: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """The rows that a policy keeps, repeats included, with all their columns whatever these are called."""
    return (
        compute_quality_metrics(docs, row_as_struct())
        .where(policy.keeps)
        .select("row.*")
    )


def _aggregate_by_case(
    ledger: DataFrame, cases: Sequence[Column], by: str, **conditions: Column
) -> DataFrame:
    """For each case, the documents and words under each condition, summed over the distinct failure masks."""
    masks = ledger.groupBy("failures").agg(
        count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    totals = [
        F.sum(when(condition, col(unit)).otherwise(0)).alias(f"{name}_{unit}")
        for name, condition in conditions.items()
        for unit in ("documents", "words")
    ]
    return masks.select("*", inline(array(*cases))).groupBy(by).agg(*totals)


def compute_rule_ablations(ledger: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Per ``rule`` of a policy: the documents and words that ``failed`` it, and those ``regained`` without it.

    An empty ledger gives no rows.
    """
    cases = [
        struct(lit(name).alias("rule"), lit(bit).cast("long").alias("bit"))
        for name, bit in RULE_BITS.items()
    ]
    only_reason = col("failures").bitwiseAND(policy.mask) == col("bit")
    tally = _aggregate_by_case(
        ledger, cases, "rule", failed=_fails_any(col("bit")), regained=only_reason
    )
    return tally.where(col("rule").isin(list(policy.rules)))


def compare_policies(ledger: DataFrame, baseline: Policy, *others: Policy) -> DataFrame:
    """Per ``version``: the documents and words ``kept``, and those ``gained`` and ``lost`` against the baseline."""
    cases = [
        struct(
            lit(policy.version).alias("version"),
            lit(policy.mask).cast("long").alias("mask"),
        )
        for policy in (baseline, *others)
    ]
    kept = ~_fails_any(col("mask"))
    return _aggregate_by_case(
        ledger,
        cases,
        "version",
        kept=kept,
        gained=kept & ~baseline.keeps,
        lost=~kept & baseline.keeps,
    )
