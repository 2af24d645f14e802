"""Tests for ingesting responses and CSV files and exporting runs as CSV. Malformed bodies and lines are synthetic."""

import csv
import json
from collections import Counter
from pathlib import Path

import pytest
from metricwatch.plans import datasets, datasets_sql
from metricwatch.session import temporary_settings
from metricwatch.sources import storage
from metricwatch.sources.run_files import read_runs, write_runs
from metricwatch.vocabulary import MEMORY_BYTES, POD_METRICS
from tests.fleet import generate_edge_case_tables
from tests.support import (
    INF,
    assert_same_rows,
    timestamp_at,
    column,
    make_df,
    write_input_file,
    collect_records,
    run_sql,
    values,
)


def list_csv_files(directory) -> list[str]:
    return sorted(
        str(path.relative_to(directory)) for path in Path(directory).rglob("*.csv")
    )


def make_run_df(spark, run_id, label, n_rows=3):
    base_row = {
        "run_id": run_id,
        "pod": "p",
        "label": label,
        "collected_at": timestamp_at(61.9),
        "cpu_usage_rate": -INF,
    }
    return make_df(
        spark,
        [
            base_row | {"row_id": n, "ts": timestamp_at(n), "pod_ready": 1e-7}
            for n in range(n_rows)
        ],
        "feature_rows",
    )


def write_file(path: Path, text: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


def test_large_and_small_run_writers_produce_identical_files(spark, tmp_path):
    runs_df = make_run_df(spark, 1, "normal", n_rows=9_000).union(
        make_run_df(spark, 2, "normal")
    )
    file_names = [
        f"run_id={run_id}/metrics_normal_20250401_000101.csv" for run_id in (1, 2)
    ]
    write_runs(runs_df, f"{tmp_path}/small")
    manifest_df = write_runs(runs_df, f"{tmp_path}/large", large_run_rows=20)
    assert list_csv_files(tmp_path / "large") == file_names
    assert all(
        (tmp_path / "large" / name).read_bytes()
        == (tmp_path / "small" / name).read_bytes()
        for name in file_names
    )
    assert_same_rows(
        read_runs(spark, f"{tmp_path}/large", manifest_df).drop("file_name"),
        runs_df.drop("row_id"),
    )


def read_csv_contents(directory) -> dict[str, bytes]:
    return {
        name: (Path(directory) / name).read_bytes()
        for name in list_csv_files(directory)
    }


def test_partition_local_and_shuffled_writes_produce_identical_files(spark, tmp_path):
    base_row = {
        "pod": "p",
        "label": "normal",
        "ts": timestamp_at(0),
        "collected_at": timestamp_at(61.9),
        "cpu_usage_rate": -INF,
    }
    pods = ("", " a ", 'b"c', '"', "d,e", "f\ng", "h\ri", "j\\k", "#l", "\tü", "p", "p")
    edge_case_rows = [
        base_row | {"run_id": 1, "pod": pod, "ts": timestamp_at(-n)}
        for pod in pods
        for n in range(2)
    ]
    run_overrides = [
        (2, {"label": ""}),
        (3, {}),
        (3, {"label": "x"}),
        (4, {"pod": None}),
        (5, {"label": None}),
        (6, {}),
    ]
    first_df = make_df(
        spark,
        [
            *edge_case_rows,
            *[
                base_row | {"run_id": run_id} | overrides
                for run_id, overrides in run_overrides
            ],
        ],
        "feature_rows",
    )
    second_df = make_df(
        spark,
        [base_row | {"run_id": run_id, "ts": timestamp_at(1)} for run_id in (6, 7)],
        "feature_rows",
    )
    runs_df = storage.materialize(first_df.coalesce(1)).union(second_df)
    write_runs(runs_df, f"{tmp_path}/gathered")
    manifest_df = write_runs(storage.materialize(runs_df), f"{tmp_path}/stored")
    assert column(manifest_df.filter("home IS NOT NULL"), "run_id", "run_id") == [
        1,
        2,
        7,
    ]
    assert read_csv_contents(tmp_path / "stored") == read_csv_contents(
        tmp_path / "gathered"
    )
    assert write_runs(
        storage.materialize(runs_df.filter("run_id < 0")), f"{tmp_path}/stored"
    ).isEmpty()
    assert len(list_csv_files(tmp_path / "stored")) == 8


@pytest.mark.alone
def test_read_partition_count_is_bounded_for_many_small_runs(spark, tmp_path):
    n_runs = 2 * spark.sparkContext.defaultParallelism + 10
    runs_df = (
        make_run_df(spark, 0, "normal")
        .drop("run_id")
        .crossJoin(spark.range(n_runs).toDF("run_id"))
    )
    write_runs(runs_df, str(tmp_path))
    assert list_csv_files(tmp_path) == sorted(
        f"run_id={n}/metrics_normal_20250401_000101.csv" for n in range(n_runs)
    )
    with temporary_settings(spark, {}, {"spark.sql.files.maxPartitionBytes": "4m"}):
        loaded_df = read_runs(spark, str(tmp_path))
        assert loaded_df.rdd.getNumPartitions() <= max(3, n_runs - 10)
        assert_same_rows(loaded_df.drop("file_name"), runs_df.drop("row_id"))


def test_export_to_non_empty_directory_returns_only_new_runs(spark, tmp_path):
    write_runs(make_run_df(spark, 1, "normal"), f"{tmp_path}/exported_runs")
    data_dir = write_input_file(
        tmp_path,
        "feature_rows",
        collect_records(make_run_df(spark, 2, "normal", n_rows=2)),
    )
    assert column(
        datasets.export_labelled_runs(spark, data_dir, output=data_dir), "run_id"
    ) == [2, 2]
    assert len(list_csv_files(tmp_path)) == 2


def write_runs_with_missing_metrics(data_dir) -> str:
    body = '{"status":"success","data":{"result":[{"metric":{"pod":"p"},"values":[[1743465600,"2"]]}]}}'
    responses = [
        (10 * run_id + n, run_id, metric, timestamp_at(0), body)
        for run_id in range(6)
        for n, metric in enumerate(POD_METRICS)
        if n != run_id
    ]
    runs = [
        (run_id, "normal", timestamp_at(0), timestamp_at(0), 15, timestamp_at(0))
        for run_id in range(6)
    ]
    return write_input_file(
        write_input_file(data_dir, "range_responses", responses),
        "collection_runs",
        runs,
    )


def test_bad_lines_are_quarantined_with_their_path(spark, awkward_dir, tmp_path):
    datasets.load_feature_files(spark, awkward_dir, output=str(tmp_path))
    quarantined_df = spark.read.parquet(f"{tmp_path}/bad_feature_lines.parquet")
    expected_reasons = {
        "unreadable time": 3,
        "no pod": 2,
        "no label": 1,
        "field count differs from the header": 2,
    }
    assert Counter(column(quarantined_df, "reason")) == expected_reasons
    assert set(column(quarantined_df, "path")) == {
        "north/raw/metrics_normal_1.csv",
        "north/metrics_no_pod.csv",
    }


def test_loading_fails_without_a_matching_file(spark, tmp_path):
    data_dir = write_input_file(
        tmp_path, "feature_files", [("notes.csv", timestamp_at(0), "pod\np")]
    )
    for csv_dir in (None, data_dir, f"{data_dir}/absent"):
        with pytest.raises(FileNotFoundError):
            datasets.load_feature_files(spark, data_dir, csv_folder=csv_dir)


def test_feature_store_merge_is_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path
):
    tables = generate_edge_case_tables()
    for name, files in (
        ("first", tables["feature_files"][:2]),
        ("second", tables["feature_files"][1:]),
    ):
        data_dir = write_input_file(
            write_input_file(tmp_path / name, "feature_rows", tables["feature_rows"]),
            "feature_files",
            files,
        )
        store_df = datasets.feature_store_merge(
            spark, data_dir, output=str(tmp_path / "out")
        )
    assert_same_rows(store_df, run_sql(datasets_sql.FEATURE_STORE, awkward_dir))
