"""Tests for detecting and removing benchmark contamination."""

import pytest

from metricwatch.llm.corpus import SCHEMAS
from metricwatch.llm.decontamination import (
    ContaminationRule,
    find_contamination,
    remove_contaminated_documents,
    remove_contaminated_spans,
)
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    random_text,
    collect_tuples,
    with_conflicting_columns,
)
from tests.support import make_df

# Synthetic benchmark items.
BENCHMARK_TEXT = (
    "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"
)
BENCHMARK_ROWS = [
    (10, BENCHMARK_TEXT),
    (10, BENCHMARK_TEXT),
    (9, "Short_Item É"),
    (8, "?!"),
    (7, None),
    (None, "nameless"),
]
THIRTEEN_WORD_PREFIX = BENCHMARK_TEXT.removesuffix(" fourteen")
DOCS = [
    (1, f"(Lead) {BENCHMARK_TEXT.upper().replace(' ', ', ')}; tail. short item É"),
    (2, f"{THIRTEEN_WORD_PREFIX} {random_text(1, 247)}"),
    (3, f"{THIRTEEN_WORD_PREFIX} {random_text(1, 248)}"),
    (4, THIRTEEN_WORD_PREFIX.removesuffix(" thirteen") + " short item é"),
    (5, None),
    (6, ""),
    (7, "short-item É"),
    (7, "short-item É"),
    (7, "clean"),
    (None, f"{random_text(2, 100_000)} nameless"),
]


def make_benchmark_df(spark, rows=BENCHMARK_ROWS):
    return with_conflicting_columns(make_df(spark, rows, SCHEMAS["benchmark"]))


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_broadcast_and_shuffle_joins_find_same_matches(spark, broadcast_bytes):
    rule = ContaminationRule(broadcast_bytes=broadcast_bytes)
    assert collect_tuples(
        find_contamination(
            make_documents_df(spark, DOCS), make_benchmark_df(spark), rule
        )
    ) == [
        (1, 19, 17, [9, 10], True, [{"start": 1, "end": 15}, {"start": 16, "end": 19}]),
        (2, 260, 13, [10], True, [{"start": 0, "end": 13}]),
        (3, 261, 13, [10], False, [{"start": 0, "end": 13}]),
        (4, 15, 0, [], False, []),
        (5, 0, 0, [], False, []),
        (6, 0, 0, [], False, []),
        (7, 1, 0, [], False, []),
        *[(7, 3, 3, [9], True, [{"start": 0, "end": 3}])] * 2,
        (None, 100_001, 1, [], False, [{"start": 100_000, "end": 100_001}]),
    ]


def test_removes_contaminated_documents_and_preserves_others(spark):
    cleaned_df = remove_contaminated_documents(
        make_documents_df(spark, DOCS), make_benchmark_df(spark)
    )
    assert collect_tuples(cleaned_df) == [
        (*DOCS[n], *CONFLICTING_COLUMNS) for n in (2, 3, 4, 5, 8, 9)
    ]


def test_removes_contaminated_spans_from_original_text(spark):
    cleaned_df = remove_contaminated_spans(
        make_documents_df(spark, [DOCS[n] for n in (0, 3, 4, 6)]),
        make_benchmark_df(spark),
    )
    assert collect_tuples(cleaned_df) == [
        (*row, *CONFLICTING_COLUMNS)
        for row in [(1, "(Lead) tail. "), DOCS[3], DOCS[4], (7, "")]
    ]


def test_handles_empty_tables(spark):
    assert (
        collect_tuples(
            find_contamination(make_documents_df(spark, []), make_benchmark_df(spark))
        )
        == []
    )
    assert collect_tuples(
        find_contamination(
            make_documents_df(spark, DOCS[:1]), make_benchmark_df(spark, [])
        )
    ) == [(1, 19, 0, [], False, [])]
