"""Tests for line deduplication and compaction of the line count store."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from metricwatch.llm.lines import LineCountStore, drop_boilerplate_lines
from tests.llm.support import CONFLICTING_COLUMNS, make_documents_df, collect_tuples

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")


def test_drops_frequent_lines_from_all_documents_and_preserves_others(spark):
    long_text = "\n".join(f"line {n}" for n in range(50_000))
    rows = [
        (1, "Menu\nown\n\ntwice\ntwice\nÉ"),
        (2, " MENU\r\n \ntwice\né\nmenu"),
        (3, "menu\t"),
        (4, "copied\n\né"),
        (4, "copied\n\né"),
        (4, "copied\n\né"),
        (5, None),
        (6, ""),
        (7, f"menu\n{long_text}"),
        (None, "menu\nnameless\n"),
    ]
    cleaned_df = drop_boilerplate_lines(
        make_documents_df(spark, rows).withColumn("n_lines", F.lit("old")), min_docs=3
    )
    assert collect_tuples(cleaned_df, *RESULT_COLUMNS) == [
        (1, "own\n\ntwice\ntwice\nÉ", 6, 1),
        (2, " \ntwice\né", 5, 2),
        (3, "", 1, 1),
        *[(4, "copied\n\né", 3, 0)] * 3,
        (5, "", 1, 0),
        (6, "", 1, 0),
        (7, long_text, 50_001, 1),
        (None, "nameless\n", 3, 1),
    ]
    assert set(collect_tuples(cleaned_df, *CONFLICTING_COLUMNS)) == {
        CONFLICTING_COLUMNS
    }


def test_each_batch_keeps_only_unseen_lines_across_compactions_and_replays(
    spark, tmp_path
):
    def process_batch(batch_id: int) -> list[tuple]:
        rows = [
            (2, f"new {batch_id}\nheader"),
            (1, f"header\nnew {batch_id - 1}\n\nnew {batch_id}\nNEW {batch_id}"),
        ]
        store = LineCountStore(spark, str(tmp_path), fan_in=2, buckets=2)
        return collect_tuples(
            store.drop_seen_lines(make_documents_df(spark, rows), batch_id),
            "doc_id",
            "text",
        )

    assert process_batch(0) == [(1, "header\nnew -1\n\nnew 0"), (2, "")]
    (tmp_path / "level0-batches1-1-buckets2-crashed").mkdir()
    for batch_id in (1, 2, 1):
        assert process_batch(batch_id) == [(1, f"\nnew {batch_id}"), (2, "")]
    store = LineCountStore(spark, str(tmp_path))
    assert [(run.level, run.first_batch, run.last_batch) for run in store.runs()] == [
        (1, 0, 1),
        (0, 2, 2),
    ]
    compacted_df = spark.read.parquet(store.runs()[0].path)
    assert collect_tuples(compacted_df, "first_batch", "n_docs") == [
        (0, 1),
        (0, 2),
        (0, 2),
        (1, 2),
    ]
    assert [Path(folder).name[:17] for folder in store.unused_folders()] == [
        "level0-batches0-0",
        "level0-batches1-1",
        "level0-batches1-1",
    ]


@pytest.mark.parametrize(("fan_in", "stored_counts"), [(2, [1, 2, 2]), (4, [1, 1])])
def test_counts_accumulate_across_batches_with_and_without_compaction(
    spark, tmp_path, fan_in, stored_counts
):
    store = LineCountStore(spark, str(tmp_path), fan_in, buckets=2)
    store.count_lines(
        make_documents_df(spark, [(1, "a\nb"), (2, "a")]), batch=0, min_docs=2
    )
    store.count_lines(make_documents_df(spark, [(3, "a\nb\nc")]), batch=1, min_docs=2)
    assert [
        count
        for (count,) in collect_tuples(
            spark.read.parquet(store.runs()[-1].path), "n_docs"
        )
    ] == stored_counts
    assert collect_tuples(
        store.drop_frequent_lines(make_documents_df(spark, [(9, "a\nb\nc\nd")]), 2),
        *RESULT_COLUMNS,
    ) == [(9, "c\nd", 4, 2)]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_tuples(drop_boilerplate_lines(make_documents_df(spark, []), batches=1))
        == []
    )
