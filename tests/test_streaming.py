"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from metricwatch.plans import detect as replay
from metricwatch.plans import detect_sql as replay_sql
from metricwatch.sources.tables import SCHEMAS
from metricwatch.streaming import slo, slo_sql
from metricwatch.streaming.flow import CATCH_UP, FOLLOW, TriggerSettings
from metricwatch.vocabulary import CPU_SECONDS, MODEL_NAME, POD_METRICS
from tests.fleet import generate_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    timestamp_at,
    column,
    write_input_file,
    collect_records,
    run_sql,
    values,
)


def split_by_arrival_order(table_name: str, n_chunks: int) -> list[list[dict]]:
    rows = (
        make_arrow_table(generate_edge_case_tables()[table_name], SCHEMAS[table_name])
        .sort_by("received_at")
        .to_pylist()
    )
    chunk_size = -(-len(rows) // n_chunks)
    return [
        rows[start : start + chunk_size] for start in range(0, len(rows), chunk_size)
    ]


def write_model_tables(data_dir) -> str:
    tables = generate_edge_case_tables()
    return write_input_file(
        write_input_file(data_dir, "model_versions", tables["model_versions"]),
        "model_nodes",
        tables["model_nodes"],
    )


def make_high_load_points(*seconds, value=9.0):
    return [
        ("api-1", timestamp_at(second), metric, value, timestamp_at(second))
        for second in seconds
        for metric in POD_METRICS
    ]


def make_replica_reading(second):
    return (1, timestamp_at(second), "apps", "web", 1, 2, timestamp_at(second))


def wait_until(condition) -> None:
    deadline = time.monotonic() + 180
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)


def test_stream_join_waits_for_delayed_anomalies(spark, tmp_path):
    data_dir = write_input_file(
        write_model_tables(tmp_path),
        "deployment_replicas",
        generate_edge_case_tables()["deployment_replicas"],
    )
    write_input_file(data_dir, "live_points", [])
    assert slo.stream_anomaly_slo(
        spark, data_dir, pace=TriggerSettings(CATCH_UP), output=data_dir
    ).isEmpty()
    write_input_file(data_dir, "live_points", make_high_load_points(0, 200))
    assert_same_rows(
        slo.stream_anomaly_slo(spark, data_dir, output=data_dir),
        run_sql(slo_sql.LIVE_IMPACTS, data_dir),
    )


@pytest.mark.parametrize("files_per_batch", [1, 3])
def test_out_of_order_files_produce_same_rows_for_any_batch_size(
    spark, tmp_path, files_per_batch
):
    chunks = split_by_arrival_order("deployment_replicas", 8)
    for index in (0, 1, 2, 7, 4, 3, 6, 5):
        data_dir = write_input_file(tmp_path, "deployment_replicas", chunks[index])
    availability_df = slo.stream_sli(
        spark, data_dir, pace=TriggerSettings(files_per_batch=files_per_batch)
    )
    assert_same_rows(availability_df, run_sql(slo_sql.LIVE_AVAILABILITY, data_dir))


@pytest.mark.alone
def test_wall_clock_finalizes_idle_stream_ticks_only_after_backlog_is_processed(
    spark, tmp_path
):
    for second in (290, -10):
        data_dir = write_input_file(
            tmp_path, "deployment_replicas", [make_replica_reading(second)]
        )
    clock_times = [timestamp_at(400)]
    trigger_settings = TriggerSettings(
        FOLLOW,
        files_per_batch=1,
        trigger_seconds=0.2,
        now=lambda: clock_times[-1].timestamp(),
    )
    changes_path = tmp_path / f"{slo.ALERT_CHANGES}.parquet"

    def has_alert_changes(count):
        return (
            lambda: changes_path.exists()
            and spark.read.schema("state string").parquet(str(changes_path)).count()
            == count
        )

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            slo.stream_slo_alert,
            spark,
            data_dir,
            pace=trigger_settings,
            output=data_dir,
        )
        try:
            wait_until(has_alert_changes(2))
            clock_times.append(timestamp_at(660))
            wait_until(has_alert_changes(3))
        finally:
            for query in spark.streams.active:
                query.stop()
    assert values(future.result(), "ts", "state") == [
        (timestamp_at(0), "pending"),
        (timestamp_at(120), "firing"),
        (timestamp_at(600), "resolved"),
    ]


def test_finalized_stream_allows_rerun_but_rejects_new_input(spark, tmp_path):
    data_dir = write_input_file(
        tmp_path, "deployment_replicas", [make_replica_reading(-10)]
    )
    for _ in range(2):
        assert column(slo.stream_sli(spark, data_dir, output=data_dir), "tick") == [
            timestamp_at(0)
        ]
    with pytest.raises(ValueError, match="went on after it was finished"):
        slo.stream_sli(
            spark,
            write_input_file(
                data_dir, "deployment_replicas", [make_replica_reading(50)]
            ),
            output=data_dir,
        )


def test_active_breach_persists_across_restart(spark, tmp_path, job_log):
    data_dir = write_input_file(
        tmp_path,
        "deployment_replicas",
        [make_replica_reading(-10), make_replica_reading(290)],
    )
    initial_changes_df = slo.stream_slo_alert(
        spark, data_dir, pace=TriggerSettings(CATCH_UP), output=data_dir
    )
    assert column(initial_changes_df, "state", "ts") == ["pending", "firing"]
    write_input_file(
        data_dir,
        "deployment_replicas",
        [make_replica_reading(590), make_replica_reading(-1000)],
    )
    changes = collect_records(
        slo.stream_slo_alert(spark, data_dir, output=data_dir), "ts"
    )
    assert [(row["active_since"], row["ts"]) for row in changes] == [
        (timestamp_at(0), timestamp_at(0)),
        (timestamp_at(0), timestamp_at(120)),
        (timestamp_at(0), timestamp_at(900)),
    ]
    assert "landed out of order" in job_log.getvalue()
    assert column(
        spark.read.parquet(f"{data_dir}/late_deployment_replicas.parquet"), "ts"
    ) == [timestamp_at(-1000)]


def test_reports_read_persisted_event_table(spark, awkward_dir, tmp_path):
    replay.detect_replay(spark, awkward_dir, output=str(tmp_path))
    reports = {
        replay.anomaly_episodes: replay_sql.EPISODES,
        replay.confirmed_summary: replay_sql.CONFIRMED_SUMMARY,
    }
    for job, sql in reports.items():
        assert_same_rows(
            job(spark, "unused", events=f"{tmp_path}/replayed_events.parquet"),
            run_sql(sql, awkward_dir),
        )
