"""Tests for quality metrics, filtering policies and rule ablations."""

import random
import re
from collections import Counter

import pytest

from metricwatch.llm import quality
from metricwatch.llm.queries import quality_ledger
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    sort_rows,
    random_text,
    collect_tuples,
)
from tests.support import make_df, physical_plan, collect_records


def reference_quality_metrics(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    texts = [
        None,
        "",
        " \n \n",
        "a b c d",
        "a a a a a",
        "a a a a a a",
        "x\nx\n x\n\n\nx",
        "😀<é> #\v|",
        "ab c d e f",
    ]
    texts += [
        "".join(rng.choices(["a ", "b ", "c\n", "#", "\t"], k=rng.randint(1, 120)))
        for _ in range(60)
    ]
    rows = [
        *enumerate(texts),
        (5, texts[5]),
        (None, f"{random_text(1, 150_000)} {random_text(1, 7)}"),
    ]
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    expected = sort_rows(
        (doc_id, *reference_quality_metrics(text or "")) for doc_id, text in rows
    )
    assert (
        collect_tuples(
            quality.compute_quality_metrics(make_documents_df(spark, rows)), *columns
        )
        == expected
    )


def test_each_rule_fails_just_beyond_threshold(spark):
    repeated_phrase = f"{random_text(2, 5)} {random_text(2, 5)}"
    cases = [
        (random_text(1, 10), []),
        (random_text(1, 9), ["too_few_words"]),
        (None, ["too_few_words"]),
        (f"{repeated_phrase} {random_text(1, 40)}", []),
        (f"{repeated_phrase} {random_text(1, 39)}", ["repeated_phrases"]),
        (random_text(1, 20) + "#####", []),
        (random_text(1, 20) + "######", ["symbol_heavy"]),
        (random_text(1, 20).upper(), ["shouting"]),
        (" ".join(map(str, range(1000, 1020))), ["few_letters"]),
        (f"{random_text(1, 20)}\nagain\nagain", ["repeated_lines"]),
        (" ".join("abcdefghijkl"), ["odd_word_length"]),
    ]
    metrics_df = quality.compute_quality_metrics(
        make_documents_df(spark, [(n, text) for n, (text, _) in enumerate(cases)])
    )
    result_df = quality.apply_policy(metrics_df, quality.STRICT_POLICY)
    assert collect_tuples(result_df, "doc_id", "kept", "rejected_by") == [
        (n, not failed_rules, failed_rules) for n, (_, failed_rules) in enumerate(cases)
    ]


def test_filtering_preserves_columns_and_avoids_shuffle(spark):
    filtered_df = quality.filter_by_policy(
        make_documents_df(
            spark,
            [(1, random_text(1, 30)), (2, "too short"), (None, random_text(2, 30))],
        )
    )
    assert collect_tuples(filtered_df) == [
        (1, random_text(1, 30), *CONFLICTING_COLUMNS),
        (None, random_text(2, 30), *CONFLICTING_COLUMNS),
    ]
    assert not re.search("Exchange|Python|Arrow", physical_plan(filtered_df))


def test_ablations_are_computed_from_failure_bitmask(spark):
    metrics_df = make_df(
        spark,
        [(0, 100), (0, 100), (1, 5), (3, 7), (4, 50)],
        "failures bigint, n_words bigint",
    )
    ablations = {
        row.pop("rule"): row
        for row in collect_records(
            quality.compute_ablations(metrics_df, [quality.BASE_POLICY]).drop("policy")
        )
    }
    assert list(ablations["too_few_words"].values()) == [True, 2, 3, 4, 5]
    assert list(ablations["repeated_phrases"].values()) == [True, 1, 3, 3, 0]
    assert list(ablations["symbol_heavy"].values()) == [False, 1, 2, 3, 50]


def test_standard_policy_rejects_low_quality_without_false_positives_beyond_base_rules(
    spark, sample_dir
):
    labelled_df = quality_ledger(spark, sample_dir).join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    low_quality_counts = Counter(
        is_kept
        for (is_kept,) in collect_tuples(labelled_df.filter("quality = 0"), "kept")
    )
    assert low_quality_counts[True] <= 0.02 * low_quality_counts[False]
    assert labelled_df.filter("quality = 1 AND NOT base_failed AND NOT kept").isEmpty()


def test_empty_input_produces_no_ablations(spark):
    assert (
        collect_tuples(
            quality.compute_ablations(
                quality.compute_quality_metrics(make_documents_df(spark, []))
            )
        )
        == []
    )


def test_policy_rejects_unknown_rules():
    with pytest.raises(ValueError, match="no_such_rule"):
        quality.QualityPolicy("v9", ("no_such_rule",))
