"""Rule-based text quality filtering.

Metrics are computed once per document into a ledger table, so policies can be applied and compared using only its
failure bitmask.

Null text is treated as empty: all its metrics are 0 and it fails ``too_few_words``. Every input row produces one
ledger row, including duplicates and rows with a null id, and empty input produces an empty ledger. Columns other
than ``doc_id`` and ``text`` are ignored. The cost is O(n log n) in a text's word count, with no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricwatch.llm.corpus import (
    WORD_PATTERN,
    covered_length,
    evaluate_once,
    or_empty,
    index_range,
    row_struct,
)

REPEAT_WINDOW = 5

# Failure condition for each rule. A rule's position sets its bit in persisted ledgers, so append new rules at the end.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_phrases": "100 * n_repeat_words > 20 * n_words",
    "symbol_heavy": "100 * n_symbols > 25 * n_words",
    "shouting": "100 * n_capitals > 60 * n_letters",
    "few_letters": "100 * n_letters < 40 * word_chars",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "odd_word_length": "word_chars < 3 * n_words OR word_chars > 10 * n_words",
    "too_many_words": "n_words > 100000",
}
RULE_BITS = {name: 1 << position for position, name in enumerate(RULES)}


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of enforced rules. A document that fails any of them is rejected."""

    version: str
    rules: tuple[str, ...]

    def __post_init__(self):
        if unknown := set(self.rules) - set(RULES):
            raise ValueError(f"unknown rules: {sorted(unknown)}")

    @property
    def mask(self) -> int:
        """Bitmask of the enforced rules."""
        return sum(RULE_BITS[name] for name in set(self.rules))

    def keeps(self) -> Column:
        """Return a predicate matching ledger rows that pass every enforced rule."""
        return F.col("failures").bitwiseAND(self.mask) == 0


BASE_POLICY = QualityPolicy("v1-base", ("too_few_words", "repeated_phrases"))
STANDARD_POLICY = QualityPolicy(
    "v2-standard", (*BASE_POLICY.rules, "symbol_heavy", "shouting", "few_letters")
)
STRICT_POLICY = QualityPolicy(
    "v3-strict",
    (*STANDARD_POLICY.rules, "repeated_lines", "odd_word_length", "too_many_words"),
)
POLICIES = (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY)


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, quality metrics and ``failures`` bitmask (one bit per failed rule)."""
    metrics = _with_failures(docs.select("doc_id", "text"))
    return metrics.select("row.doc_id", *metrics.columns[1:])


def apply_policy(
    ledger: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add ``policy``, ``kept`` and ``rejected_by`` (the enforced rules that failed) columns to a ledger."""
    failed_rules = [
        F.when(F.col("failures").bitwiseAND(RULE_BITS[name]) != 0, name)
        for name in policy.rules
    ]
    reasons = F.array_compact(F.array(*failed_rules).cast("array<string>"))
    return ledger.withColumns(
        {
            "policy": F.lit(policy.version),
            "kept": policy.keeps(),
            "rejected_by": reasons,
        }
    )


def filter_by_policy(
    docs: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return the documents that pass the policy, with all columns unchanged."""
    return _with_failures(docs).filter(policy.keeps()).select("row.*")


def compute_ablations(
    ledger: DataFrame, policies: Sequence[QualityPolicy] = POLICIES
) -> DataFrame:
    """For each policy and rule, count the documents that fail the rule and those retained with and without it."""
    counts_by_mask = ledger.groupBy("failures").agg(
        F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )
    cases = [
        F.struct(
            F.lit(policy.version).alias("policy"),
            F.lit(rule).alias("rule"),
            F.lit(rule in policy.rules).alias("enforced"),
            (F.col("failures").bitwiseAND(bit) != 0).alias("fails"),
            (F.col("failures").bitwiseAND(policy.mask & ~bit) == 0).alias(
                "passes_others"
            ),
        )
        for policy in policies
        for rule, bit in RULE_BITS.items()
    ]
    return (
        counts_by_mask.select("n_docs", "n_words", F.inline(F.array(*cases)))
        .groupBy("policy", "rule", "enforced")
        .agg(
            F.expr("sum(if(fails, n_docs, 0)) AS docs_failing"),
            F.expr("sum(if(passes_others AND NOT fails, n_docs, 0)) AS docs_kept_with"),
            F.expr("sum(if(passes_others, n_docs, 0)) AS docs_kept_without"),
            F.expr("sum(if(passes_others AND fails, n_words, 0)) AS words_at_stake"),
        )
    )


def _with_failures(docs: DataFrame) -> DataFrame:
    text = or_empty("row.text")
    words = F.col("words")
    lines = F.col("lines")
    tokenized = (
        docs.select(row_struct())
        .select(
            "row",
            evaluate_once(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)).alias(
                "words"
            ),
        )
        .select("*", evaluate_once(_hash_windows(words)).alias("hashed"))
        .select(
            "row",
            "words",
            evaluate_once(_find_candidate_windows(words, F.col("hashed"))).alias(
                "suspects"
            ),
        )
        .select(
            "row",
            "words",
            evaluate_once(_find_repeated_starts(F.col("suspects"))).alias("starts"),
        )
        .select(
            "*",
            evaluate_once(
                F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
            ).alias("lines"),
        )
    )
    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": _count_chars(text, r"#*$%&|<>"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": covered_length(F.col("starts"), REPEAT_WINDOW),
        "n_lines": F.size(lines),
        "n_letters": _count_chars(text, r"\p{L}\p{M}"),
        "n_capitals": _count_chars(text, r"\p{Lu}"),
    }
    metrics_struct = F.struct(
        *(value.cast("long").alias(name) for name, value in metrics.items())
    )
    failure_bits = [
        F.when(F.expr(RULES[name]), bit).otherwise(0).cast("long")
        for name, bit in RULE_BITS.items()
    ]
    return tokenized.select("row", F.inline(F.array(metrics_struct))).withColumn(
        "failures", sum(failure_bits)
    )


def _count_chars(text: Column, character_class: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{character_class}]+", ""))


def _window_at(words: Column, start: Column) -> list[Column]:
    return [words[start + offset] for offset in range(REPEAT_WINDOW)]


def _hash_windows(words: Column) -> Column:
    """Return a sorted array of longs, each packing a window's hash (high bits) and start index (low bits).

    Longs sort much faster than strings.
    """
    starts = index_range(F.size(words) - REPEAT_WINDOW + 1)
    return F.sort_array(
        F.transform(
            starts,
            lambda start: F.shiftleft(
                F.hash(*_window_at(words, start)).cast("long"), 32
            )
            + start,
        )
    )


def _find_candidate_windows(words: Column, hashed_windows: Column) -> Column:
    """Return sorted (phrase, start) structs for the windows whose hash occurs more than once."""
    candidates = _keep_adjacent_duplicates(
        hashed_windows, lambda window: F.shiftright(window, 32)
    )
    starts = F.transform(
        candidates, lambda window: window.bitwiseAND(0xFFFFFFFF).cast("int")
    )
    return F.sort_array(
        F.transform(
            starts,
            lambda start: F.struct(
                F.concat_ws(" ", *_window_at(words, start)).alias("phrase"),
                start.alias("start"),
            ),
        )
    )


def _find_repeated_starts(candidates: Column) -> Column:
    return F.sort_array(
        _keep_adjacent_duplicates(candidates, lambda window: window["phrase"])["start"]
    )


def _keep_adjacent_duplicates(sorted_items: Column, key) -> Column:
    return F.filter(
        sorted_items,
        lambda item, i: (key(item) == key(F.get(sorted_items, i - 1)))
        | (key(item) == key(F.get(sorted_items, i + 1))),
    )
