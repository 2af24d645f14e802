"""Tests for forward fill, restart deltas and rolling statistics, over full histories and per tick."""

import re
from random import Random

import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from metricwatch.operators import ticks
from metricwatch.operators.features import (
    LATEST_VALUE_AGG,
    build_features,
    forward_fill,
    pivot_metrics,
)
from metricwatch.operators.ticks import (
    features_at_ticks,
    build_historical_features,
    build_live_features,
)
from metricwatch.plans.features import any_metric_features, wide_matrix
from metricwatch.plans.features_sql import DYNAMIC_FEATURES
from metricwatch.sources import storage
from metricwatch.streaming.detect_sql import LIVE_FEATURES
from metricwatch.vocabulary import BASE_COLUMNS, POD_METRICS, RESTARTS
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    timestamp_at,
    column,
    make_df,
    write_input_file,
    physical_plan,
    collect_records,
    run_sql,
)

CPU = "cpu_usage_rate"
MATRIX_SCHEMA = f"pod string, ts timestamp, {', '.join(f'{metric} double' for metric in POD_METRICS)}"


def make_matrix_df(spark, metric, values, step=15):
    defaults = dict.fromkeys(POD_METRICS, 1.0)
    return make_df(
        spark,
        [
            defaults | {"pod": "p", "ts": timestamp_at(step * n), metric: x}
            for n, x in enumerate(values)
        ],
        MATRIX_SCHEMA,
    )


def make_points(event_time, arrival_time=None, **values):
    metric_values = values or dict.fromkeys(POD_METRICS, 1.0)
    return [
        (
            "p",
            timestamp_at(event_time),
            metric,
            value,
            timestamp_at(arrival_time or event_time),
        )
        for metric, value in metric_values.items()
    ]


def test_forward_fill_covers_two_rows_regardless_of_time_gap(spark):
    filled_df = forward_fill(
        make_matrix_df(spark, CPU, [None, 1.0, None, None, None, 2.0], step=100_000),
        ["pod"],
    )
    rows = collect_records(filled_df, "ts")
    assert [row[CPU] for row in rows] == [None, 1, 1, 1, None, 2]
    assert [row["n_filled"] for row in rows] == [0, 0, 1, 1, 0, 0]


@pytest.mark.parametrize(
    ("counts", "deltas"),
    [
        ([0, 1, None, 3, 0, INF, 4], [0, 1, 0, 2, 0, 0, 0]),
        ([0, 1, None, None, None, 5], [0, 1, 0, 0, 0, 0]),
    ],
)
def test_restart_delta(spark, counts, deltas):
    assert (
        column(
            forward_fill(make_matrix_df(spark, RESTARTS, counts), ["pod"]),
            "restart_delta",
            "ts",
        )
        == deltas
    )


def test_infinite_value_counts_toward_window_size_but_not_mean(spark):
    rows = collect_records(
        build_features(make_matrix_df(spark, CPU, [1, 2, INF, 4, 5, 6, 7, 8]), ["pod"]),
        "ts",
    )
    assert [row[f"{CPU}_rolling_mean"] for row in rows] == pytest.approx(
        [1, 1.5, 1.5, 7 / 3, 3, 4.25, 5.5, 6]
    )
    assert rows[2][CPU] == INF
    assert {row["pod_ready_rolling_std"] for row in rows} == {0.0}


def pandas_reference_features(history: pd.DataFrame) -> pd.DataFrame:
    filled_pdf = history.ffill(limit=2)
    delta = filled_pdf.pop(RESTARTS).diff()
    complete_pdf = filled_pdf.assign(
        restart_delta=delta.where((delta > 0) & (delta < INF), 0.0)
    ).dropna()
    windows = complete_pdf.rolling(5, min_periods=1)
    means = windows.mean()
    stddevs = windows.std().fillna(0)
    return complete_pdf.join(means.add_suffix("_rolling_mean")).join(
        stddevs.add_suffix("_rolling_std")
    )


cell_strategy = st.sampled_from([None, None, 0.0, 1.0, 2.0, 4.0, INF])
history_strategy = st.lists(
    st.tuples(*[cell_strategy] * len(POD_METRICS)), min_size=8, max_size=21
)


@pytest.mark.alone
@settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(history_strategy, min_size=8, max_size=8))
def test_history_and_tick_features_match_pandas(spark, pod_histories):
    rows = [
        (f"p{pod}", timestamp_at(-15 * age), *values)
        for pod, history in enumerate(pod_histories)
        for age, values in enumerate(history)
    ]
    wide_df = make_df(spark, rows, MATRIX_SCHEMA)
    wide_pdf = wide_df.toArrow().to_pandas().set_index(["pod", "ts"]).sort_index()
    reference_pdf = (
        wide_pdf.groupby("pod", group_keys=False)
        .apply(pandas_reference_features)
        .reset_index()
        .round(6)
    )
    history_features = build_features(wide_df, ["pod"]).toArrow()
    tick_features = (
        build_historical_features(wide_df)
        .where(f"unix_seconds(tick) = {timestamp_at(0).timestamp()}")
        .drop("tick")
        .toArrow()
    )
    for actual, expected in (
        (history_features, reference_pdf),
        (tick_features, reference_pdf.groupby("pod").tail(1)),
    ):
        rounded = pa.Table.from_pandas(actual.to_pandas().round(6), actual.schema)
        assert_same_rows(rounded, pa.Table.from_pandas(expected, actual.schema))


def test_late_or_updated_point_affects_only_later_ticks(spark):
    points_df = make_df(
        spark,
        [
            *make_points(0),
            *make_points(0, 45, cpu_usage_rate=9.0),
            *make_points(0, 100, pod_ready=NAN),
        ],
        "live_points",
    )
    assert column(build_live_features(points_df), CPU, "tick") == [1.0, 1.0, 9.0, 9.0]
    assert build_historical_features(
        pivot_metrics(points_df, ["pod"], LATEST_VALUE_AGG)
    ).isEmpty()


def test_inactive_pod_is_retained_until_its_rows_leave_the_window(spark):
    rows = collect_records(
        build_live_features(
            make_df(
                spark,
                [*make_points(0), *make_points(60, cpu_usage_rate=3.0)],
                "live_points",
            )
        ),
        "tick",
    )
    assert [row["tick"] for row in rows] == [
        timestamp_at(tick) for tick in range(0, 301, 30)
    ]
    assert [rows[-1][name] for name in ("ts", *BASE_COLUMNS)] == [
        timestamp_at(60),
        3.0,
        1.0,
        1.0,
        1.0,
        1.0,
        0.0,
    ]


@pytest.mark.alone
def test_tick_window_is_pruned_to_required_rows(spark, monkeypatch):
    monkeypatch.setattr(
        ticks, "features_at_ticks", lambda windows, redelivered: windows
    )
    points_df = make_df(
        spark,
        [point for time in range(0, 601, 15) for point in make_points(time)],
        "live_points",
    )
    window_sizes = column(
        build_live_features(points_df).selectExpr("tick", "size(rows) AS n_rows"),
        "n_rows",
        "tick",
    )
    # Any value may still be retracted after the last arrival, so those ticks receive their full window.
    assert window_sizes == [1, 3, 5, *[6] * 18, *range(19, 0, -2)]


def test_live_features_match_sql_with_late_early_duplicate_and_retracted_points(
    spark, tmp_path
):
    rng, points = Random(1), []
    for pod in range(120):
        step = rng.choice((7, 15, 15, 40))
        fault_rate = rng.choice((0, 0.02, 0.1, 0.3))
        metrics = rng.choice((POD_METRICS, POD_METRICS, POD_METRICS, POD_METRICS[:-1]))
        for time in range(-20 * step, 20 * step, step):
            for metric in metrics:
                for delay in (
                    rng.sample((-70, 1, 35, 95, 200, 400), 2)
                    if rng.random() < fault_rate
                    else (1, 2)
                ):
                    value = (
                        rng.choice((None, NAN, INF))
                        if rng.random() < fault_rate
                        else rng.randrange(50)
                    )
                    points.append(
                        (
                            f"p{pod}",
                            timestamp_at(time),
                            metric,
                            value,
                            timestamp_at(time + delay),
                        )
                    )
    points += points[::7]
    expected = run_sql(LIVE_FEATURES, write_input_file(tmp_path, "live_points", points))
    assert_same_rows(
        build_live_features(make_df(spark, points, "live_points")), expected
    )


def test_null_pods_form_one_group_and_null_timestamps_are_dropped(spark):
    valid_points = [point for time in range(0, 200, 15) for point in make_points(time)]
    null_time_points = [
        ("p", None, CPU, 9.0, timestamp_at(0)),
        ("p", timestamp_at(0), CPU, 9.0, None),
    ]
    features_df = build_live_features(
        make_df(
            spark,
            [
                *valid_points,
                *null_time_points,
                *[(None, *point[1:]) for point in valid_points],
            ],
            "live_points",
        )
    )
    assert_same_rows(
        features_df.where("pod IS NULL").drop("pod"),
        features_df.where("pod = 'p'").drop("pod"),
    )
    assert features_df.count() == 34
    assert build_live_features(
        make_df(spark, null_time_points, "live_points")
    ).isEmpty()


def test_batched_windows_do_not_leak_values_into_each_other(spark):
    defaults = dict.fromkeys(POD_METRICS, 1.0)
    windows = [
        (timestamp_at(0), "gap", [defaults | {"at": 1, CPU: None}]),
        (
            timestamp_at(0),
            "first",
            [
                defaults | {"at": 2, CPU: None, RESTARTS: 9.0},
                defaults | {"at": 1, CPU: 3.0, RESTARTS: 7.0},
            ],
        ),
        (timestamp_at(0), "empty", []),
        (timestamp_at(0), "second", [defaults | {"at": 1, CPU: INF}]),
    ]
    schema = f"tick timestamp, pod string, rows array<struct<at:bigint,{':double,'.join(POD_METRICS)}:double>>"
    features_df = features_at_ticks(make_df(spark, windows, schema).repartition(1))
    assert "lambdafunction" not in physical_plan(features_df)
    columns = (
        "pod",
        CPU,
        f"{CPU}_rolling_mean",
        "restart_delta",
        "restart_delta_rolling_mean",
    )
    rows = [
        tuple(row.values())
        for row in collect_records(features_df.select(*columns), "pod")
    ]
    assert rows == [("first", 3.0, 3.0, 2.0, 1.0), ("second", INF, None, 0.0, 0.0)]


def test_rejects_input_without_pod_metrics(spark, tmp_path):
    with pytest.raises(ValueError, match="none of the six"):
        wide_matrix(
            spark,
            write_input_file(tmp_path, "live_points", make_points(0, disk_bytes=1.0)),
        )


def test_any_metric_features_shuffles_one_row_per_pod_and_timestamp(spark, tmp_path):
    data_dir = write_input_file(
        tmp_path,
        "live_points",
        [point for time in range(-300, 300, 15) for point in make_points(time)],
    )
    plan = re.sub(r"#\d+L?", "", physical_plan(any_metric_features(spark, data_dir)))
    full_shuffle_keys = {"pod, ts", "pod, _slice"}
    boundary_shuffle_keys = {"pod", "pod, feature"}
    assert (
        set(re.findall(r"hashpartitioning\((.*), \d+\)", plan))
        == full_shuffle_keys | boundary_shuffle_keys
    )


@pytest.mark.alone
@pytest.mark.parametrize("broadcast_limit", [1000, 0])
def test_hot_key_updates_are_aggregated_before_shuffle(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(storage, "BROADCAST_ROW_LIMIT", broadcast_limit)
    hot_key_points = [
        ("stuck", timestamp_at(0), "disk", float(n), timestamp_at(n))
        for n in range(1_000)
    ]
    sparse_points = [
        (
            "p",
            timestamp_at(1_000 * n),
            f"m{m}",
            None if n % 7 < m else float(n),
            timestamp_at(0),
        )
        for n in range(30)
        for m in (0, 3)
    ]
    data_dir = write_input_file(
        tmp_path,
        "live_points",
        [
            *hot_key_points,
            ("stuck", timestamp_at(15), "disk", NAN, timestamp_at(15)),
            *sparse_points,
            *sparse_points,
        ],
    )
    features_df = any_metric_features(spark, data_dir)
    assert "partial_max_by" in physical_plan(features_df)
    assert_same_rows(features_df, run_sql(DYNAMIC_FEATURES, data_dir))


def test_any_metric_features_handles_duplicates_updates_and_nulls(spark, tmp_path):
    assert any_metric_features(
        spark, write_input_file(tmp_path, "live_points", [])
    ).isEmpty()
    points = [
        *make_points(0, disk=2.0) * 2,
        *make_points(15, disk=9.0),
        *make_points(15, 20, disk=None),
        ("p", timestamp_at(30), "disk", 9.0, None),
        *make_points(45, 50, disk=5.0),
        *make_points(45, disk=9.0),
        ("p", timestamp_at(60), None, 9.0, timestamp_at(60)),
        (None, timestamp_at(0), "disk", 9.0, timestamp_at(0)),
        ("q", None, "disk", 7.0, timestamp_at(0)),
    ]
    features_df = any_metric_features(
        spark, write_input_file(tmp_path, "live_points", points), window_rows=2
    )
    assert [
        (row["pod"], row["ts"], row["value"], row["rolling_mean"])
        for row in collect_records(features_df, "pod", "ts")
    ] == [
        ("p", timestamp_at(0), 2, 2),
        ("p", timestamp_at(15), 2, 2),
        ("p", timestamp_at(30), 2, 2),
        ("p", timestamp_at(45), 5, 3.5),
        ("q", None, 7, 7),
    ]
