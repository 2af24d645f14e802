"""Tests for idempotent table writes, failure recovery and broadcast size limits."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from metricwatch.operators.evaluation import compute_roc_curve
from metricwatch.session import temporary_settings
from metricwatch.sources import sinks, storage
from metricwatch.sources.deltas import DeltaFolder
from tests.support import column, make_df, physical_plan

SCHEMA = "key int, value string, part int"


def upsert(spark, output_dir, *rows):
    table_df = sinks.upsert(
        make_df(spark, list(rows), SCHEMA),
        f"{output_dir}/table",
        "part",
        sinks.make_upsert_merge("key"),
    )
    return column(table_df, "value", "key")


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    upsert(spark, tmp_path, (1, "a", 1), (2, "b", 1), (3, "c", 2))
    files_before = set((tmp_path / "table/part=2").iterdir())
    assert upsert(spark, tmp_path, (2, "B", 1), (4, "d", 3)) == ["a", "B", "c", "d"]
    assert set((tmp_path / "table/part=2").iterdir()) == files_before


def test_upsert_recovers_from_interrupted_partition_swap(spark, tmp_path, monkeypatch):
    def fail_after_removing_partition(*_):
        (tmp_path / "table/part=1").rename(tmp_path / "lost")
        raise OSError("lost the file system")

    upsert(spark, tmp_path, (1, "a", 1), (2, "b", 1))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(sinks, "replace_partitions", fail_after_removing_partition)
        upsert(spark, tmp_path, (2, "B", 1))
    assert upsert(spark, tmp_path, (2, "B", 1), (3, "c", 1)) == ["a", "B", "c"]


def test_batches_write_incrementally_until_deltas_are_compacted(spark, tmp_path):
    def open_table() -> DeltaFolder:
        return DeltaFolder(
            spark,
            str(tmp_path),
            SCHEMA,
            lambda df: sinks.deduplicate_by_precedence(df, ["key"], ["part"]),
            2,
        )

    def list_batch_ranges() -> list[str]:
        return sorted(
            path.name.removeprefix("batches=") for path in tmp_path.glob("batches=*")
        )

    open_table().upsert(
        make_df(spark, [(key, "old", 0) for key in range(1_000)], SCHEMA), 0
    )
    writer = open_table()
    for batch_id in (1, 2, 2):
        writer.upsert(
            make_df(spark, [(1, f"new {batch_id}", batch_id)], SCHEMA), batch_id
        )
    assert list_batch_ranges() == ["0-0", "0-1", "1-1", "2-2"]
    assert spark.read.parquet(f"{tmp_path}/batches=2-2").count() == 1
    assert column(open_table().read(F.col("key") < 3), "value", "key") == [
        "old",
        "new 2",
        "old",
    ]
    writer.upsert(make_df(spark, [(1, "late", 0)], SCHEMA), 3)
    assert list_batch_ranges() == ["0-0", "0-1", "0-3", "2-3"]
    assert (
        column(open_table().read(), "value", "key") == ["old", "new 2"] + ["old"] * 998
    )


@pytest.mark.parametrize("n_rows", [10, 40])
def test_roc_curve_computes_each_score_once_below_and_above_broadcast_limit(
    spark, monkeypatch, n_rows
):
    monkeypatch.setattr(storage, "BROADCAST_ROW_LIMIT", 20)
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    scored_df = spark.range(1).selectExpr(f"explode(sequence(1, {n_rows})) AS n")
    scored_df = scored_df.selectExpr("n / 100 AS anomaly_score", "n % 2 = 0 AS actual")
    assert (
        compute_roc_curve(scored_df.mapInArrow(count_rows, scored_df.schema)).count()
        == n_rows + 1
    )
    assert row_counter.value == n_rows


def test_publish_does_not_overwrite_existing_output(spark, tmp_path):
    sinks.publish(spark.range(1), str(tmp_path), "first")
    with pytest.raises(FileExistsError):
        sinks.publish(spark.range(2), str(tmp_path), "first")
    assert spark.read.parquet(f"{tmp_path}/first").count() == 1


@pytest.mark.parametrize(("n_rows", "is_broadcast"), [(10, True), (11, False)])
def test_lookup_is_broadcast_only_within_row_limit(
    spark, monkeypatch, n_rows, is_broadcast
):
    monkeypatch.setattr(storage, "BROADCAST_ROW_LIMIT", 10)
    with temporary_settings(spark, {}, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = spark.range(100).join(
            storage.broadcast_if_small(spark.range(n_rows)), "id"
        )
        assert ("BroadcastHashJoin" in physical_plan(joined_df)) == is_broadcast
        assert joined_df.count() == n_rows


@pytest.mark.alone
def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    checkpoints_before = set(Path(checkpoint_dir).glob("*/rdd-*"))
    materialized_df = storage.materialize(spark.range(3))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - checkpoints_before
    assert materialized_df.count() == 3
    assert storage.resolve_output_dir(spark, None).startswith(checkpoint_dir)


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


@pytest.mark.alone
def test_temporary_settings_respect_and_restore_session_config(spark):
    configured_key = "spark.sql.session.timeZone"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    time_zone = spark.conf.get(configured_key)
    with temporary_settings(
        spark,
        {configured_key: "UTC", unset_key: "5"},
        {"spark.sql.shuffle.partitions": "1"},
    ):
        assert [
            spark.conf.get(key)
            for key in (configured_key, unset_key, "spark.sql.shuffle.partitions")
        ] == [time_zone, "5", "1"]
    assert (
        spark.conf.get(unset_key, None),
        spark.conf.get("spark.sql.shuffle.partitions"),
    ) == (None, "3")
