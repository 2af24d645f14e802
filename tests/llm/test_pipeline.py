"""End-to-end tests for the corpus pipeline."""

import pyarrow.parquet as pq

import corpus_pipeline
from metricwatch.llm.corpus import read_corpus
from metricwatch.llm.piece_model import PieceModel
from metricwatch.llm.pieces import decode_documents
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    write_text_tables,
    random_text,
    collect_tuples,
    with_conflicting_columns,
)

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    clean_rows = [(n, random_text(n, 60)) for n in range(10)] + [
        (10, random_text(10, 20_000)),
        (None, random_text(11, 60)),
    ]
    rows = [(doc_id, f"Subscribe now\n{text}") for doc_id, text in clean_rows]
    rows += [
        rows[0],
        (20, None),
        (21, ""),
        (22, "spam " * 50),
        (23, random_text(1, 58)),
        (24, random_text(99, 40)),
    ]
    data_dir = write_text_tables(
        tmp_path, documents=rows, benchmark=[(1, random_text(99, 15))]
    )
    encoded_df = corpus_pipeline.run_pipeline(
        spark, data_dir, output=str(tmp_path / "out")
    )
    assert (
        collect_tuples(
            decode_documents(encoded_df, PieceModel.load()), "doc_id", "text"
        )
        == clean_rows
    )

    stage_outputs = [
        pq.read_table(tmp_path / "out" / f"{name}.parquet")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert [(table.column_names, len(table)) for table in stage_outputs] == [
        (COLUMNS, n) for n in (15, 15, 13, 12)
    ]
    assert all(
        row["n_chars"] == len(row["text"]) for row in stage_outputs[-1].to_pylist()
    )


def test_line_deduplication_preserves_extra_columns(spark, tmp_path):
    data_dir = write_text_tables(tmp_path, documents=[(1, "text")])
    docs_df = with_conflicting_columns(read_corpus(spark, data_dir, "documents"))
    assert collect_tuples(
        corpus_pipeline.deduplicate_lines(spark, docs_df, data_dir)
    ) == [(1, "text", None, None, 4, *CONFLICTING_COLUMNS)]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        collect_tuples(
            corpus_pipeline.run_pipeline(
                spark, write_text_tables(tmp_path, documents=[], benchmark=[])
            )
        )
        == []
    )
