"""Tests for availability recording and alerting, error budgets and dashboard refresh."""

import pytest

from metricwatch.operators import availability, budgets
from metricwatch.plans import dashboard, slo
from metricwatch.sources.tables import Period
from tests.support import (
    timestamp_at,
    column,
    make_df,
    write_input_file,
    collect_records,
)


def make_replica_readings(*counts):
    """Build one deployment's readings from (tick, available) pairs, one second before each tick with 400 desired replicas."""
    return [
        (1, timestamp_at(tick - 1), "apps", "web", available, 400, timestamp_at(tick))
        for tick, available in counts
    ]


def make_availability_df(spark, *counts):
    return availability.record_availability(
        make_df(spark, make_replica_readings(*counts), "deployment_replicas")
    )


def test_error_budget_per_tick(spark):
    rows = collect_records(
        make_availability_df(spark, (0, 404), (300, 399), (600, 398), (900, 360)),
        "tick",
    )
    assert [row["unavailability"] for row in rows] == pytest.approx(
        [0, 0.0025, 0.005, 0.1]
    )
    assert [row["budget_remaining"] for row in rows] == [1, pytest.approx(0.5), 0, 0]


def test_alert_persists_across_midnight_and_resets_on_missing_tick(spark):
    states_df = availability.compute_alert_states(
        make_availability_df(spark, (-300, 390), (0, 390), (600, 390), (900, 398))
    )
    expected = (
        ["pending"] * 8
        + ["firing"] * 32
        + ["pending"] * 8
        + ["firing"] * 12
        + ["inactive"] * 20
    )
    assert column(states_df, "state", "ts") == expected
    assert "97.50%" in column(states_df, "description", "ts")[0]


def test_downtime_expires_from_budget_window_after_exactly_thirty_days(spark):
    window_seconds = budgets.BUDGET_SECONDS
    rows = collect_records(
        budgets.compute_trailing_budget(
            make_availability_df(
                spark, (0, 133), (window_seconds - 300, 400), (window_seconds, 400)
            )
        ),
        "tick",
    )
    assert [row["downtime_minutes"] for row in rows] == [pytest.approx(3.3375)] * 2 + [
        0
    ]
    assert [row["n_ticks"] for row in rows] == [1, 2, 2]


def test_rerun_upserts_by_tick(spark, tmp_path):
    for run_name, counts in (
        ("first", [(-300, 1), (0, 2), (300, 3)]),
        ("second", [(300, 4), (600, 5)]),
    ):
        data_dir = write_input_file(
            tmp_path / run_name, "deployment_replicas", make_replica_readings(*counts)
        )
        result_df = slo.slo_rules(spark, data_dir, output=str(tmp_path / "out"))
    assert column(result_df, "available", "tick") == [1, 2, 4, 5]


def test_two_namespaces_share_an_output(spark, tmp_path):
    staging_row = (2, timestamp_at(-1), "staging", "web", 7, 7, timestamp_at(0))
    data_dir = write_input_file(
        tmp_path,
        "deployment_replicas",
        [*make_replica_readings((0, 1), (300, 2)), staging_row],
    )
    assert column(
        slo.slo_rules(
            spark,
            data_dir,
            period=Period(timestamp_at(0), timestamp_at(299)),
            output=data_dir,
        ),
        "available",
    ) == [1]
    assert column(
        slo.slo_rules(spark, data_dir, namespace="staging", output=data_dir),
        "available",
    ) == [7]
    assert column(
        spark.read.parquet(f"{data_dir}/availability.parquet"), "available", "namespace"
    ) == [1, 7]


def test_dashboard_refresh_overwrites_all_eleven_panels(spark, awkward_dir, tmp_path):
    dashboard.dashboard_refresh(spark, awkward_dir, output=str(tmp_path))
    summary_df = dashboard.dashboard_refresh(
        spark,
        awkward_dir,
        window_minutes=2,
        until=timestamp_at(0),
        output=str(tmp_path),
    )
    assert column(summary_df, "ts") == [timestamp_at(0)] * 6
    assert len(list(tmp_path.glob("*.parquet"))) == 11
    history = collect_records(
        dashboard.panel_memory_by_pod(spark, awkward_dir), "pod", "ts"
    )
    written_rows = collect_records(
        spark.read.parquet(f"{tmp_path}/memory_by_pod.parquet"), "pod", "ts"
    )
    assert written_rows == [
        row for row in history if timestamp_at(-120) <= row["ts"] <= timestamp_at(0)
    ]
