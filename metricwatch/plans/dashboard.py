"""Dashboard jobs: individual panels over the full history, and a refresh of all panels for a recent time range."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from metricwatch.functions.times import MICROS, MINUTE, to_epoch_micros
from metricwatch.operators import panels
from metricwatch.operators.availability import record_availability
from metricwatch.operators.grid import LOOKBACK_MICROS
from metricwatch.sources.sinks import overwrite_tables
from metricwatch.sources.storage import resolve_output_dir, materialize_summary
from metricwatch.sources.tables import (
    read_table,
    get_table_time_range,
    get_time_range,
    filter_time_range,
)
from metricwatch.vocabulary import NAMESPACE

__all__ = [
    "dashboard_refresh",
    "panel_pods_running",
    "panel_active_alerts",
    "panel_slo_compliance",
    "panel_cpu_by_pod",
    "panel_cpu_pressure",
    "panel_memory_by_pod",
    "panel_restarts_by_pod",
    "panel_pod_status",
    "memory_leak_trend",
]

_SUMMARY_PANELS = (
    "pods_running",
    "active_alerts",
    "cpu_pressure",
    "sli",
    "budget_remaining",
    "budget_consumed",
)


def _read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_samples")


def _get_time_range(spark: SparkSession, data_dir: str) -> tuple[int, int]:
    """Return the first and last sample timestamps in epoch microseconds, with the last floored to a grid step."""
    first_ts, last_ts = get_table_time_range(spark, data_dir, "metric_samples") or (
        0,
        -1,
    )
    return first_ts, last_ts - last_ts % panels.STEP_MICROS


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    namespace: str = NAMESPACE,
    window_minutes: int = 60,
    until: datetime | None = None,
    output: str | None = None,
) -> DataFrame:
    """Overwrite all eleven panel tables and return the six summary values with their status colours.

    The time range ends at ``until``, which defaults to the latest scrape. Only that range and a five-minute
    lookback are read. Finding the latest scrape reads two days of data if the table is partitioned by day,
    and otherwise scans the whole timestamp column.
    """
    samples = _read_samples(spark, data_dir)
    first_ts, now = (
        (None, to_epoch_micros(until)) if until else _get_time_range(spark, data_dir)
    )
    start = now - window_minutes * MINUTE * MICROS
    recent = filter_time_range(samples, start - LOOKBACK_MICROS, now)
    if first_ts is None:
        first_ts = (
            (get_time_range(recent) or (now + 1,))[0]
            if filter_time_range(samples, None, start).isEmpty()
            else start
        )

    def filter_to_window(df: DataFrame, time_col: str = "ts") -> DataFrame:
        return filter_time_range(df, start, now, time_col)

    def build_summary_panel(
        df: DataFrame, value_col: str, status_col: str = "status", time_col: str = "ts"
    ) -> DataFrame:
        return filter_to_window(
            df.select(time_col, value_col, status_col).toDF("ts", "value", "status")
        )

    monitored_range = (max(first_ts, start), now)
    replicas = filter_time_range(
        read_table(spark, data_dir, "deployment_replicas"), start - LOOKBACK_MICROS, now
    )
    availability = record_availability(replicas, namespace)
    compliance = materialize_summary(
        filter_to_window(panels.compute_slo_compliance(availability), "tick")
    )
    tables = overwrite_tables(
        spark,
        resolve_output_dir(spark, output),
        pods_running=lambda: build_summary_panel(
            panels.ready_pods(recent, namespace), "ready_pods"
        ),
        active_alerts=lambda: build_summary_panel(
            panels.active_alerts(recent, namespace, monitored_range), "active_alerts"
        ),
        sli=lambda: build_summary_panel(compliance, "sli", "sli_status", "tick"),
        budget_remaining=lambda: build_summary_panel(
            compliance, "budget_remaining", "remaining_status", "tick"
        ),
        cpu_by_pod=lambda: filter_to_window(panels.sum_cpu_by_pod(recent, namespace)),
        cpu_pressure=lambda: build_summary_panel(
            panels.compute_cpu_pressure(recent, namespace), "cpu_per_pod"
        ),
        slo_compliance=lambda: compliance.select("tick", "sli", "target", "compliant"),
        budget_consumed=lambda: build_summary_panel(
            compliance, "budget_consumed", "consumed_status", "tick"
        ),
        memory_by_pod=lambda: filter_to_window(
            panels.sum_memory_by_pod(recent, namespace)
        ),
        restarts_by_pod=lambda: filter_to_window(
            panels.sum_restarts_by_pod(recent, namespace)
        ),
        pod_status=lambda: panels.get_pod_status(recent, namespace, now),
    )
    return panels.get_latest_panel_values(
        {name: tables[name] for name in _SUMMARY_PANELS}
    )


def panel_pods_running(
    spark: SparkSession, data_dir: str, *, namespace: str = NAMESPACE
) -> DataFrame:
    """Return the number of ready pods over time, with its status colour."""
    return panels.ready_pods(_read_samples(spark, data_dir), namespace)


def panel_active_alerts(
    spark: SparkSession, data_dir: str, *, namespace: str = NAMESPACE
) -> DataFrame:
    """Return the number of firing alerts over time, filling with zero when there are none."""
    return panels.active_alerts(
        _read_samples(spark, data_dir), namespace, _get_time_range(spark, data_dir)
    )


def panel_slo_compliance(
    spark: SparkSession, data_dir: str, *, namespace: str = NAMESPACE
) -> DataFrame:
    """Return pod availability against its SLO target, with remaining and consumed error budget and their status colours."""
    return panels.compute_slo_compliance(
        record_availability(
            read_table(spark, data_dir, "deployment_replicas"), namespace
        )
    )


def panel_cpu_by_pod(
    spark: SparkSession, data_dir: str, *, namespace: str = NAMESPACE
) -> DataFrame:
    """Return each pod's CPU usage in cores over time."""
    return panels.sum_cpu_by_pod(_read_samples(spark, data_dir), namespace)


def panel_cpu_pressure(
    spark: SparkSession, data_dir: str, *, namespace: str = NAMESPACE
) -> DataFrame:
    """Return the average CPU usage per pod over time, with its status colour."""
    return panels.compute_cpu_pressure(_read_samples(spark, data_dir), namespace)


def panel_memory_by_pod(
    spark: SparkSession, data_dir: str, *, namespace: str = NAMESPACE
) -> DataFrame:
    """Return each pod's memory working set over time."""
    return panels.sum_memory_by_pod(_read_samples(spark, data_dir), namespace)


def panel_restarts_by_pod(
    spark: SparkSession, data_dir: str, *, namespace: str = NAMESPACE
) -> DataFrame:
    """Return each pod's cumulative container restarts and flag unstable pods."""
    return panels.sum_restarts_by_pod(_read_samples(spark, data_dir), namespace)


def panel_pod_status(
    spark: SparkSession, data_dir: str, *, namespace: str = NAMESPACE
) -> DataFrame:
    """List every current pod with its readiness, sorted by name."""
    now = _get_time_range(spark, data_dir)[1]
    return panels.get_pod_status(
        filter_time_range(_read_samples(spark, data_dir), now - LOOKBACK_MICROS, now),
        namespace,
        now,
    )


def memory_leak_trend(
    spark: SparkSession, data_dir: str, *, namespace: str = NAMESPACE
) -> DataFrame:
    """Detect memory leaks from steady upward trends in each pod's working set."""
    return panels.fit_memory_trends(
        panels.sum_memory_by_pod(_read_samples(spark, data_dir), namespace)
    )
