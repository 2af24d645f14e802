"""Tests for SLIs, error budgets and panels, using hand-computed cases that cover nulls, boundaries and ties."""

from metricwatch import vocabulary as names
from metricwatch.plans import dashboard, scrapes, slo
from tests.support import NAN, timestamp_at, write_input_file, values


def make_request_samples(
    series_id, service, increase, metric=names.HTTP_REQUESTS, **labels
):
    """Build two samples of a counter that grows by ``increase`` over the five minutes ending at second 0."""
    base_row = {
        "series_id": series_id,
        "metric": metric,
        "namespace": "apps",
        "service": service,
        "pod": "p",
        **labels,
    }
    return [
        base_row | {"ts": timestamp_at(-300), "value": 1000.0},
        base_row | {"ts": timestamp_at(0), "value": 1000.0 + increase},
    ]


def buckets(service, **increases):
    bounds = {"fast": "0.5", "one": "1", "one_again": "1.0", "all": "+Inf"}
    metric = names.HTTP_DURATION_BUCKETS
    return [
        row
        for name, increase in increases.items()
        for row in make_request_samples(1, service, increase, metric, le=bounds[name])
    ]


def make_replica_readings(*readings):
    """Build ``deployment_replicas`` rows from (deployment_id, second, available, desired) tuples."""
    return [
        (
            deployment_id,
            timestamp_at(second),
            "apps",
            f"web-{deployment_id}",
            *counts,
            timestamp_at(second),
        )
        for deployment_id, second, *counts in readings
    ]


def make_metric_samples(series_id, metric, samples, pod="p", container="c", **labels):
    return [
        (
            series_id,
            timestamp_at(t),
            metric,
            "apps",
            pod,
            container,
            labels,
            value,
            timestamp_at(t),
        )
        for t, value in samples.items()
    ]


def until(df, second):
    return df.filter(f"unix_seconds(ts) <= {timestamp_at(second).timestamp()}")


def test_http_availability(spark, tmp_path):
    rows = [
        *make_request_samples(1, "edge", 2970, code=None),
        *make_request_samples(2, "edge", 30, code="503"),
    ]
    rows += [
        *make_request_samples(3, "", 150, code="404"),
        *make_request_samples(4, None, 150, code="500"),
    ]
    rows += make_request_samples(5, "idle", 0, code="200")
    result_df = slo.http_availability(
        spark, write_input_file(tmp_path, "http_samples", rows * 2)
    )
    assert values(
        result_df, "service", "request_rate", "error_rate", "availability", "breached"
    ) == [
        ("edge", 10, 0.1, 0.99, False),
        ("idle", 0, 0, None, None),
        ("unknown", 1, 0.5, 0.5, True),
    ]


def test_http_latency(spark, tmp_path):
    rows = [
        *buckets("between", fast=270, one=150, one_again=150, all=300),
        *buckets("beyond", one=30, all=300),
    ]
    rows += [
        *buckets("falling", fast=300, one=30, all=150),
        *buckets("idle", fast=0, all=0),
        *buckets("open", fast=9),
    ]
    result_df = slo.http_latency_p95(
        spark, write_input_file(tmp_path, "http_samples", rows)
    )
    assert values(
        result_df, "service", "request_rate", "p95_seconds", "share_fast"
    ) == [
        ("between", 1, 0.75, 0.9),
        ("beyond", 1, 1, None),
        ("falling", 1, 0.475, 1),
        ("idle", 0, None, None),
    ]


def test_burn_rate_thresholds_are_exclusive_and_budget_is_clamped_at_zero(
    spark, tmp_path
):
    readings = make_replica_readings(
        (1, -1, 928, 1000), (1, 299, 0, 0), (1, 21_599, 970, 1000), (1, 43_199, 0, 1000)
    )
    data_dir = write_input_file(
        write_input_file(tmp_path, "deployment_replicas", readings), "http_samples", []
    )
    assert values(
        slo.burn_rate_alerts(spark, data_dir), "tick", "burn_5m", "burn_6h", "severity"
    ) == [
        (timestamp_at(0), 14.4, 14.4, "warning"),
        (timestamp_at(21_600), 6, 6, "ok"),
        (timestamp_at(43_200), 200, 200, "critical"),
    ]
    columns = (
        "budget_minutes",
        "n_ticks",
        "breach_ticks",
        "spent_minutes",
        "budget_remaining",
    )
    assert values(slo.slo_budget_report(spark, data_dir), *columns) == [
        (216, 3, 3, 5.51, 0.974490741)
    ]
    write_input_file(
        data_dir,
        "deployment_replicas",
        make_replica_readings(
            (1, 599, 995, 1000), *[(1, 899 + 300 * n, 0, 1) for n in range(50)]
        ),
    )
    assert values(slo.slo_budget_report(spark, data_dir), *columns) == [
        (216, 54, 53, 255.535, 0)
    ]


def test_deployment_budget_ignores_surplus_replicas_and_groups_by_tick_date(
    spark, tmp_path
):
    readings = make_replica_readings(
        (1, -1, 1, 4), (2, -1, 9, 6), (1, -301, 0, 0), (3, -1, None, 5)
    )
    data_dir = write_input_file(tmp_path, "deployment_replicas", readings)
    columns = (
        "day",
        "deployment_id",
        "short_ticks",
        "missing_replica_minutes",
        "downtime_minutes",
    )
    assert values(slo.budget_by_deployment(spark, data_dir), *columns) == [
        (timestamp_at(-1).date(), 1, 0, 0, 0),
        (timestamp_at(0).date(), 1, 1, 15, 1.5),
        (timestamp_at(0).date(), 2, 0, 0, 0),
    ]


def test_breach_spans_five_minute_gaps_and_fires_after_two_minutes(spark, tmp_path):
    readings = [
        (1, -120, 1, 2),
        (1, -60, None, 2),
        (1, 0, 0, 2),
        (1, 300, 1, 2),
        (1, 601, 1, 2),
        (1, 720, 1, 2),
    ]
    data_dir = write_input_file(
        tmp_path,
        "deployment_replicas",
        make_replica_readings(*readings, (1, 730, 199, 200), (1, 740, 0, 0)),
    )
    columns = ("started_at", "fired_at", "last_breach_at", "n_readings", "worst_ratio")
    assert values(slo.deployment_breaches(spark, data_dir), *columns) == [
        (timestamp_at(-120), timestamp_at(0), timestamp_at(300), 3, 0),
        (timestamp_at(601), None, timestamp_at(720), 2, 0.5),
    ]


def test_compliance_status_at_threshold_boundaries(spark, tmp_path):
    readings = make_replica_readings(
        (1, -1, 9975, 10_000), (1, 299, 996, 1000), (1, 599, 95, 100), (1, 899, 0, 0)
    )
    result_df = dashboard.panel_slo_compliance(
        spark, write_input_file(tmp_path, "deployment_replicas", readings)
    )
    assert values(
        result_df,
        "tick",
        "compliant",
        "sli_status",
        "remaining_status",
        "consumed_status",
    ) == [
        (timestamp_at(0), True, "green", "green", "yellow"),
        (timestamp_at(300), True, "green", "yellow", "red"),
        (timestamp_at(600), False, "yellow", "red", "red"),
        (timestamp_at(900), None, None, None, None),
    ]


def test_readiness_and_alert_panels(spark, tmp_path):
    readiness = [
        {0: 1.0, 15: None},
        {0: 1.0, 15: 0.0},
        {0: 1.0, 30: 0.0},
        {0: 1.0, 15: NAN},
        {-15: 1.0},
    ]
    pods = ["gone", "b", "Z", "b", None]
    rows = [
        row
        for n in range(5)
        for row in make_metric_samples(
            n, names.POD_READINESS, readiness[n], pods[n], condition="true"
        )
    ]
    rows += make_metric_samples(5, names.POD_READINESS, {0: 1.0}, condition="false")
    rows += make_metric_samples(
        6, names.ALERTS, {0: 1.0, 15: 3.0, 30: None}, alertstate="firing"
    )
    data_dir = write_input_file(
        tmp_path,
        "metric_samples",
        rows
        + make_metric_samples(7, names.ALERTS, {0: 1.0, 44: 1.0}, alertstate="pending"),
    )
    running_pods = values(
        until(dashboard.panel_pods_running(spark, data_dir), 30),
        "ts",
        "ready_pods",
        "status",
    )
    assert running_pods == [
        (timestamp_at(-15), 1, "red"),
        (timestamp_at(0), 5, "green"),
        (timestamp_at(15), 3, "yellow"),
        (timestamp_at(30), 2, "red"),
    ]
    alerts = values(
        dashboard.panel_active_alerts(spark, data_dir), "ts", "active_alerts", "status"
    )
    assert alerts == [
        (timestamp_at(-15), 0, "green"),
        (timestamp_at(0), 1, "yellow"),
        (timestamp_at(15), 3, "red"),
        (timestamp_at(30), 0, "green"),
    ]
    pod_statuses = values(
        dashboard.panel_pod_status(spark, data_dir), "row_no", "pod", "status"
    )
    assert pod_statuses == [
        (1, "Z", "red"),
        (2, "b", "red"),
        (3, "b", "green"),
        (4, "unknown", "green"),
    ]


def test_usage_panels_and_pod_metrics_exclude_pod_level_totals(spark, tmp_path):
    rows = make_metric_samples(
        1, names.CPU_SECONDS, {-300: 500.0, 0: 650.0}
    ) + make_metric_samples(2, names.CPU_SECONDS, {-300: 90.0, 0: 30.0})
    rows += make_metric_samples(
        3, names.CPU_SECONDS, {-300: 0.0, 0: 999.0}, container=""
    ) + make_metric_samples(4, names.CPU_SECONDS, {0: 1.0})
    rows += make_metric_samples(
        5, names.MEMORY_BYTES, {-300: 2.5e6}
    ) + make_metric_samples(6, names.MEMORY_BYTES, {0: 9e9}, container=None)
    rows += make_metric_samples(
        7, names.CONTAINER_RESTARTS, {-301: 4.0}
    ) + make_metric_samples(8, names.CONTAINER_RESTARTS, {0: 0.0})
    rows += make_metric_samples(
        9, names.CONTAINER_RESTARTS, {0: 1.0}, pod="", container=None
    )
    rows += make_metric_samples(10, names.POD_INFO, {0: 1.0}) + make_metric_samples(
        11, names.POD_INFO, {0: 1.0}
    )
    data_dir = write_input_file(tmp_path, "metric_samples", rows * 2)

    def collect_at_time_zero(job, *columns):
        return values(
            job(spark, data_dir).filter(
                f"unix_seconds(ts) = {timestamp_at(0).timestamp()}"
            ),
            *columns,
        )

    assert collect_at_time_zero(
        dashboard.panel_cpu_by_pod, "pod", "cpu_cores", "n_series"
    ) == [("p", 0.6, 2)]
    assert collect_at_time_zero(
        dashboard.panel_cpu_pressure, "n_pods", "cpu_per_pod", "status"
    ) == [(2, 0.3, "yellow")]
    assert collect_at_time_zero(dashboard.panel_memory_by_pod, "pod", "memory_mb") == [
        ("p", 2.5)
    ]
    assert collect_at_time_zero(dashboard.panel_restarts_by_pod, "pod", "unstable") == [
        ("p", False),
        ("unknown", True),
    ]
    assert collect_at_time_zero(scrapes.pod_metrics, "pod", "metric", "value") == [
        ("p", "cpu_usage_rate", 0.6),
        ("p", "memory_working_set_bytes", 2.5e6),
        ("p", "pod_restarts_total", 0),
        ("unknown", "pod_restarts_total", 1),
    ]


def test_leak_detection_requires_twenty_points_and_positive_slope(spark, tmp_path):
    cases = {"flat": (0, 20), "leak": (1, 20), "short": (1, 19), "shrinks": (-1, 20)}
    rows = [
        row
        for series_id, (pod, (slope, count)) in enumerate(cases.items())
        for row in make_metric_samples(
            series_id,
            names.MEMORY_BYTES,
            {t: 1e3 + slope * t for t in range(0, 15 * count, 15)} | {15 * count: None},
            pod,
        )
    ]
    trends_df = dashboard.memory_leak_trend(
        spark, write_input_file(tmp_path, "metric_samples", rows)
    )
    assert values(trends_df, "pod", "bytes_per_minute", "r_squared", "leaking") == [
        ("flat", 0, None, False),
        ("leak", 60, 1, True),
        ("shrinks", -60, 1, False),
    ]
