"""Tests for evaluation, incidents and drift using a single-tree model with manually verifiable scores."""

from metricwatch import vocabulary as names
from metricwatch.operators import budgets, detection, incidents
from metricwatch.operators.availability import record_availability
from metricwatch.plans import detect, evaluate, explore, features
from metricwatch.vocabulary import MODEL_FEATURES, MODEL_NAME, POD_METRICS, RESTARTS
from tests.support import INF, NAN, timestamp_at, make_df, write_input_file, values

# One tree fitted on two rows. CPU above 1 scores 0.5 (leaf depth 1); all other values score 0.25 (leaf depth 2).
NODES = [
    (0, 0, 1.0, 1, 2, 2, 0),
    (1, 0, 0.5, 3, 4, 1, 1),
    *((n, -1, 0.0, -1, -1, 1, 1 + (n > 2)) for n in (2, 3, 4)),
]


def write_model_tables(data_dir) -> str:
    scaler = [(name, 0.0, 1.0) for name in MODEL_FEATURES]
    versions = [(1, MODEL_NAME, 1, 1, timestamp_at(0), ["prod"], scaler, 2, 0.1, 0.25)]
    versions += [(2, "blind", 1, 2, timestamp_at(0), ["Prod"], scaler[:1], 2, 0.1, 0.5)]
    nodes = [(model_id, 0, *node) for model_id in (1, 2) for node in NODES]
    return write_input_file(
        write_input_file(data_dir, "model_versions", versions), "model_nodes", nodes
    )


def write_model_and_labelled_rows(data_dir) -> str:
    cases = [
        ("anomaly", 9.0),
        ("anomaly", 1.0),
        ("normal", 9.0),
        *[("normal", 0.0)] * 2,
        ("Anomaly", 0.0),
    ]
    rows = [
        dict.fromkeys(MODEL_FEATURES, cpu) | {"row_id": n, "label": label}
        for n, (label, cpu) in enumerate(cases)
    ]
    return write_input_file(
        write_model_tables(data_dir),
        "feature_rows",
        [*rows, rows[0] | {"row_id": 9, "restart_delta": NAN}],
    )


def write_model_and_cpu_points(data_dir, cpu_by_second: dict[int, float]) -> str:
    points = [
        (
            "p",
            timestamp_at(second),
            metric,
            cpu if metric == "cpu_usage_rate" else 0.0,
            timestamp_at(second),
        )
        for second, cpu in cpu_by_second.items()
        for metric in POD_METRICS
    ]
    return write_input_file(write_model_tables(data_dir), "live_points", points)


def make_availability_df(spark, *replica_counts):
    readings = [
        (
            1,
            timestamp_at(tick - 1),
            "apps",
            "web",
            available,
            desired,
            timestamp_at(tick),
        )
        for tick, available, desired in replica_counts
    ]
    return record_availability(make_df(spark, readings, "deployment_replicas"))


def test_class_report(spark, tmp_path):
    report_df = evaluate.class_report(spark, write_model_and_labelled_rows(tmp_path))
    assert values(report_df, "entry", "recall", "f1_score", "support") == [
        ("accuracy", None, 0.666666667, 6),
        ("anomaly", 0.5, 0.5, 2),
        ("macro avg", 0.625, 0.625, 6),
        ("normal", 0.75, 0.75, 4),
        ("weighted avg", 0.666666667, 0.666666667, 6),
    ]


def test_contamination_thresholds_interpolate_between_normal_scores(spark, tmp_path):
    thresholds_df = evaluate.contamination_cuts(
        spark, write_model_and_labelled_rows(tmp_path)
    )
    assert values(
        thresholds_df,
        "cut_no",
        "n_normal",
        "threshold",
        "true_positives",
        "false_positives",
    ) == [
        (1, 4, 0.44, 1, 1),
        (2, 4, 0.425, 1, 1),
        (3, 4, 0.389, 1, 1),
    ]


def test_each_model_version_is_evaluated_with_its_own_features_and_threshold(
    spark, tmp_path
):
    comparison_df = evaluate.compare_model_versions(
        spark, write_model_and_labelled_rows(tmp_path)
    )
    assert values(
        comparison_df,
        "model_id",
        "is_prod",
        "n_rows",
        "n_detected",
        "precision",
        "roc_auc",
    ) == [
        (1, True, 6, 2, 0.5, 0.625),
        (2, False, 7, 0, 0, 0.708333333),
    ]


def test_high_cpu_anomaly_is_confirmed_from_raw_scrapes_on_third_hit(spark, tmp_path):
    pods = [("apps", "busy", 4.0), ("apps", "calm", 0.1), ("other", "elsewhere", 4.0)]
    metrics = (
        names.CPU_SECONDS,
        names.MEMORY_BYTES,
        names.RECEIVED_BYTES,
        names.TRANSMITTED_BYTES,
    )
    rows = [
        (
            10 * n + m,
            timestamp_at(second),
            metric,
            namespace,
            pod,
            "app",
            {"condition": "true"},
            cores * second,
            timestamp_at(second),
        )
        for n, (namespace, pod, cores) in enumerate(pods)
        for m, metric in enumerate((*metrics, names.POD_READINESS))
        for second in range(0, 181, 15)
    ]
    events_df = detect.detect_from_scrapes(
        spark,
        write_input_file(write_model_tables(tmp_path), "metric_samples", rows * 2),
    )
    assert values(events_df.select("pod").distinct(), "pod") == [("busy",), ("calm",)]
    assert values(events_df.filter("hit").select("pod").distinct(), "pod") == [
        ("busy",)
    ]
    # The counter starts at 0, so its five-minute rate after t seconds is 4 * t / 300, which exceeds 1 after 75 seconds.
    early_events_df = events_df.filter(
        f"pod = 'busy' AND unix_seconds(tick) <= {timestamp_at(180).timestamp()}"
    )
    assert values(
        early_events_df, "tick", "anomaly_score", "consecutive", "is_anomaly"
    ) == [
        (timestamp_at(30), 0.25, 0, False),
        (timestamp_at(60), 0.25, 0, False),
        (timestamp_at(90), 0.5, 1, False),
        (timestamp_at(120), 0.5, 2, False),
        (timestamp_at(150), 0.5, 3, True),
        (timestamp_at(180), 0.5, 4, True),
    ]


def test_top_cause_is_metric_that_clears_hits_when_reset_to_scaler_center(
    spark, tmp_path
):
    data_dir = write_model_and_cpu_points(
        tmp_path, {0: 2.0, 30: 7.0, 60: 3.0, 90: 0.0, 120: 5.0, 150: 5.0, 180: 0.0}
    )
    columns = (
        "cause_rank",
        "first_hit",
        "metric",
        "score_drop",
        "n_cleared",
        "peak_value",
    )
    assert values(detect.anomaly_causes(spark, data_dir), *columns) == [
        (1, timestamp_at(0), "cpu_usage_rate", 0.25, 3, 7),
        (2, timestamp_at(0), "memory_working_set_bytes", 0, 0, 0),
        (3, timestamp_at(0), "network_receive_bytes_rate", 0, 0, 0),
        (4, timestamp_at(0), "restart_delta", 0, 0, 0),
    ]


def test_hourly_drift_is_flagged_only_beyond_threshold(spark, tmp_path):
    drift_df = detect.feature_drift(
        spark, write_model_and_cpu_points(tmp_path, {0: 2.0, 3600: -2.5})
    ).filter("feature = 'cpu_usage_rate'")
    assert values(
        drift_df, "hour_start", "n_rows", "share_below", "share_above", "drifted"
    ) == [
        (timestamp_at(0), 11, 0, 0, False),
        (timestamp_at(3600), 11, 1, 0, True),
    ]


def test_confirmation_tuning_counts_a_gap_as_delay_not_as_a_miss(spark):
    ticks = [
        (timestamp_at(t), "p", 0.5, hit)
        for t, hit in ((0, True), (30, False), (60, True), (90, True), (600, True))
    ]
    scored_df = make_df(
        spark, ticks, "tick timestamp, pod string, anomaly_score double, hit boolean"
    )
    tuning_df = detection.tune_confirmation(
        detection.confirm_hits(scored_df, detection.DetectorSettings()), 4
    )
    assert values(tuning_df, *tuning_df.columns) == [
        (1, 2, 0, 1, 4, 0),
        (2, 1, 1, 1, 2, 30),
        (3, 1, 1, 1, 1, 540),
        (4, 0, 2, 0, 0, None),
    ]


def test_budget_impact_uses_latest_availability_within_five_minutes_even_if_undefined(
    spark,
):
    ticks = [
        (timestamp_at(second), "p", 0.9, "critical")
        for second in (-30, 0, 300, 600, 900, 1200, 1230)
    ]
    anomalies_df = make_df(
        spark,
        ticks,
        "tick timestamp, pod string, anomaly_score double, severity string",
    )
    availability_df = make_availability_df(
        spark, (0, 1, 1), (300, 0, 0), (600, 199, 200), (900, 198, 200)
    )
    assert values(
        budgets.with_budget_impact(anomalies_df, availability_df),
        "tick",
        "sli_tick",
        "impact",
    ) == [
        (timestamp_at(-30), None, "unknown"),
        (timestamp_at(0), timestamp_at(0), "none"),
        (timestamp_at(300), timestamp_at(300), "unknown"),
        (timestamp_at(600), timestamp_at(600), "burning"),
        (timestamp_at(900), timestamp_at(900), "breaching"),
        (timestamp_at(1200), timestamp_at(900), "breaching"),
        (timestamp_at(1230), None, "unknown"),
    ]


def test_incidents_rank_by_downtime_then_peak_then_pod(spark):
    intervals = [
        ("b", 270, 330, 0.6),
        ("a", 270, 330, 0.6),
        ("c", 270, 330, 0.7),
        ("d", -90, -30, 0.9),
        ("e", 0, 90, 0.1),
    ]
    episodes = [
        (pod, timestamp_at(start), timestamp_at(end), peak)
        for pod, start, end, peak in intervals
    ]
    episodes = make_df(
        spark,
        episodes,
        "pod string, first_hit timestamp, last_hit timestamp, peak_score double",
    )
    ranked_df = budgets.prioritize_incidents(
        episodes, make_availability_df(spark, (0, 1, 2), (300, 0, 0)), 30
    )
    assert values(ranked_df, "priority", "pod", "downtime_minutes") == [
        (1, "e", 1),
        (2, "c", 0.25),
        (3, "a", 0.25),
        (4, "b", 0.25),
        (5, "d", 0),
    ]


def test_alert_and_incident_overlap_at_interval_boundaries(spark):
    intervals = {
        "ends on it": (-60, 0),
        "before": (-60, -15),
        "long": (-30, 9_000),
        "last": (7_215, 7_215),
    }
    alerts = [
        ("p", name, timestamp_at(start), timestamp_at(end))
        for name, (start, end) in (intervals | {"after": (7_230, 7_245)}).items()
    ]
    episodes = [(pod, timestamp_at(0), timestamp_at(7_200)) for pod in "pq"]
    matched_df = incidents.match_alerts(
        make_df(
            spark,
            alerts,
            "pod string, alertname string, fired_at timestamp, last_firing timestamp",
        ),
        make_df(
            spark, episodes, "pod string, confirmed_at timestamp, last_hit timestamp"
        ),
        interval_seconds=30,
    )
    assert values(matched_df, "pod", "alertname", "outcome", "lead_seconds") == [
        ("p", "after", "alert_only", None),
        ("p", "before", "alert_only", None),
        ("p", "ends on it", "both", -60),
        ("p", "last", "both", 7_215),
        ("p", "long", "both", -30),
        ("q", None, "detector_only", None),
    ]


def test_new_metric_gets_forward_fill_and_rolling_stats_and_long_gaps_drop_the_timestamp(
    spark, tmp_path
):
    series = {
        "disk": [2.0, NAN, None, None, 8.0],
        "lag_std": [1.0] * 5,
        RESTARTS: [1.0, 3.0, 0.0, 0.0, INF],
    }
    points = [
        ("p", timestamp_at(n), name, value, timestamp_at(n))
        for name, samples in series.items()
        for n, value in enumerate(samples)
    ]
    data_dir = write_input_file(
        tmp_path,
        "live_points",
        [*points, ("p", timestamp_at(9), "restart_delta", 5.0, timestamp_at(9))],
    )
    rows = values(
        features.any_metric_features(spark, data_dir, window_rows=2),
        "feature",
        "ts",
        "value",
        "rolling_mean",
    )
    assert [row[1] for row in rows] == [
        timestamp_at(0),
        timestamp_at(1),
        timestamp_at(2),
        timestamp_at(4),
    ] * 3
    assert [row[2:] for row in rows] == [
        *[(2, 2)] * 3,
        (8, 5),
        *[(1, None)] * 4,
        (0, 0),
        (2, 1),
        (0, 1),
        (0, 0),
    ]


def test_correlation_uses_pairwise_complete_rows_and_is_unaffected_by_excluded_outliers(
    spark, tmp_path
):
    pairs = [(1e9 + 1, 3.0), (1e9 + 2, 1.0), (1e9 + 3, 2.0), (-1e18, None), (INF, 5.0)]
    rows = [
        {"cpu_usage_rate": a, "restart_delta": b, "pod_ready": 0.1} for a, b in pairs
    ]
    matrix_df = explore.correlation_matrix(
        spark,
        write_input_file(
            write_input_file(tmp_path, "feature_rows", rows[:1]),
            "feature_rows",
            rows[1:],
        ),
    )
    assert values(
        matrix_df.filter("feature_a = 'cpu_usage_rate' AND n > 0"),
        "feature_b",
        "n",
        "correlation",
    ) == [
        ("cpu_usage_rate", 4, 1),
        ("pod_ready", 4, None),
        ("restart_delta", 3, -0.5),
    ]
