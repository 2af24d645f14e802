"""Tests comparing byte and passage deduplication with a brute-force reference."""

import random
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from metricwatch.llm.arrays import Stream
from metricwatch.llm.blocks import DocumentBlocks
from metricwatch.llm.repeats import RepeatSearch, remove_repeats
from metricwatch.llm.suffix_array import remove_repeated_bytes, build_suffix_arrays
from tests.llm.support import make_documents_df, sort_rows, random_text, collect_tuples


def make_edge_case_corpus() -> list[tuple]:
    rng = random.Random(1)
    passage = random_text(0, 45)
    texts = [
        None,
        "",
        " \n\t",
        "short",
        "a" * 49,
        "a" * 50,
        "a" * 400,
        "ab " * 70,
        "ab " * 23,
    ]
    texts += ["ñ" * 60, "é" + "ñ" * 25]
    texts += [
        "\x00" * 70,
        "x" + "\x00" * 55,
        passage.replace(" ", "\n \t"),
        f"{random_text(1, 22)} {random_text(1, 22)}",
    ]
    texts += [
        f"{random_text(n, rng.randint(0, 30))} {passage} {random_text(-n, rng.randint(0, 30))}"
        for n in range(2, 160)
    ]
    texts += [
        " ".join(rng.choices(["a", "b"], [9, 1], k=rng.randint(15, 90)))
        for _ in range(40)
    ]
    texts += [passage[start : start + 170] for start in range(0, 120, 7)] + [
        passage
    ] * 60
    texts += [random_text(7, 40_000), random_text(7, 40_000)[100_000:] + " z" * 40_000]
    ids = rng.sample(range(-50, 1000), len(texts))
    duplicate_id_rows = [(2000, random_text(-900, 30))] * 2 + [
        (2001, random_text(-901, 30)),
        (2001, "one " + random_text(-901, 30)),
    ]
    return [
        *zip(ids, texts),
        *duplicate_id_rows,
        (None, passage),
        (None, random_text(-902, 30)),
        (None, random_text(-902, 30)),
    ]


def find_repeats_brute_force(
    rows: list[tuple], tokenize, window: int, within_documents: bool
) -> list[tuple]:
    """Return the document ID, tokens and per-token removal mask for each row."""
    first_rank, results = {}, []
    for row_index, (doc_id, text) in enumerate(
        sorted(rows, key=lambda r: (r[0] is None, r[0], (r[1] or "").encode()))
    ):
        tokens = tokenize((text or "").encode())
        removal_mask = [False] * len(tokens)
        for start in range(len(tokens) - window + 1):
            rank = (row_index, start) if within_documents else doc_id
            if first_rank.setdefault(tokens[start : start + window], rank) != rank:
                removal_mask[start : start + window] = [True] * window
        results.append((doc_id, tokens, removal_mask))
    return results


def expected_rows(masked_rows: list[tuple], detokenize) -> list[tuple]:
    def mask_to_spans(mask: list[bool]) -> list[dict]:
        runs = [
            [n for n, _ in run]
            for is_removed, run in groupby(enumerate(mask), lambda pair: pair[1])
            if is_removed
        ]
        return [{"start": run[0], "end": run[-1] + 1} for run in runs]

    return sort_rows(
        (
            doc_id,
            len(tokens),
            sum(removal_mask),
            mask_to_spans(removal_mask),
            detokenize(
                [t for t, is_removed in zip(tokens, removal_mask) if not is_removed]
            ),
        )
        for doc_id, tokens, removal_mask in masked_rows
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.lists(st.integers(1, 3), max_size=40), min_size=1, max_size=5))
def test_suffix_arrays_equal_sorted_suffixes(texts):
    expected, symbols = [], []
    for text in texts:
        expected += [
            len(symbols) + start
            for start in sorted(range(len(text) + 1), key=lambda start: text[start:])
        ]
        symbols += [*text, 0]
    assert build_suffix_arrays(np.array(symbols, np.int16)).tolist() == expected


@pytest.mark.parametrize(
    "min_bytes, block_bytes", [(50, 8 << 20), (50, 50_000), (7, 200_000), (1, 400_000)]
)
def test_repeated_bytes_match_brute_force(spark, min_bytes, block_bytes):
    rows = make_edge_case_corpus()
    deduplicated_df = remove_repeated_bytes(
        make_documents_df(spark, rows), min_bytes, block_bytes
    )
    assert collect_tuples(deduplicated_df) == expected_rows(
        find_repeats_brute_force(rows, bytes, min_bytes, False), bytes
    )


def test_passage_repeated_in_many_contexts_does_not_skew_shards(spark):
    def assert_small_shards(shards, window):
        assert shards.shard_sizes.max(initial=0) < 128
        return np.zeros(
            sum(len(text) - window + 1 for text in shards.texts.to_pylist()), bool
        )

    docs_df = make_documents_df(
        spark,
        [
            (n, f"{random_text(n, 6)} {random_text(0, 12)} {random_text(n + 5000, 6)}")
            for n in range(1, 2000)
        ],
    )
    search = RepeatSearch(Stream.of_bytes, 50, False, assert_small_shards)
    assert (
        remove_repeats(DocumentBlocks(docs_df, 100_000), search).toArrow().num_rows
        == 1999
    )


@pytest.mark.parametrize("hot_id", [None, 7])
def test_hot_key_rows_are_distributed_across_blocks(spark, hot_id):
    blocks = DocumentBlocks(
        make_documents_df(spark, [(hot_id, random_text(n, 20)) for n in range(600)]),
        12_000,
    )
    block_sizes = collect_tuples(
        blocks.map(lambda _, docs: pa.table({"n_rows": [len(docs)]}), "n_rows bigint")
    )
    assert sum(n_rows for (n_rows,) in block_sizes) == 600 and max(block_sizes) < (120,)
