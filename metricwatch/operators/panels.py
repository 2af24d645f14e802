"""Build the tables that back the dashboard panels."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricwatch import vocabulary as names
from metricwatch.functions.grading import higher_is_better, lower_is_better
from metricwatch.functions.labels import get_label
from metricwatch.functions.times import (
    MICROS,
    MINUTE,
    floor_time,
    timestamp_literal,
    seconds_between,
)
from metricwatch.operators.availability import AVAILABILITY_TARGET
from metricwatch.operators.counters import compute_counter_rates
from metricwatch.operators.grid import (
    LOOKBACK_MICROS,
    resample_to_grid,
    is_valid_sample,
)
from metricwatch.operators.ordering import add_row_numbers
from metricwatch.operators.profiles import BYTES_PER_MB
from metricwatch.operators.samples import select_samples

STEP_MICROS = names.STEP_SECONDS * MICROS

# Status colour thresholds for each panel.
READY_POD_COLOURS = higher_is_better(3, 5)
ALERT_COLOURS = lower_is_better(1, 3)
SLI_COLOURS = higher_is_better(0.95, 0.99)
BUDGET_REMAINING_COLOURS = higher_is_better(0.2, 0.5)
CPU_PRESSURE_COLOURS = lower_is_better(0.3, 0.7)
BUDGET_CONSUMED_COLOURS = lower_is_better(0.5, 0.8)

TREND_SECONDS = 15 * MINUTE
MIN_TREND_POINTS = 20
MIN_LEAK_FIT = 0.9

_SERIES_KEYS = ("series_id", "pod")


def _resample_gauge(samples: DataFrame, namespace: str, metric: str) -> DataFrame:
    return resample_to_grid(select_samples(samples, namespace, metric), _SERIES_KEYS)


def _sum_by_pod(
    samples: DataFrame, namespace: str, metric: str, output_col: str
) -> DataFrame:
    return (
        _resample_gauge(samples, namespace, metric)
        .groupBy("pod", "ts")
        .agg(F.sum("value").alias(output_col))
    )


def _compute_cpu_rates(samples: DataFrame, namespace: str) -> DataFrame:
    return compute_counter_rates(
        select_samples(samples, namespace, names.CPU_SECONDS), _SERIES_KEYS
    )


def ready_pods(samples: DataFrame, namespace: str) -> DataFrame:
    """Count ready pods at each time step and add a status colour."""
    totals = (
        _resample_gauge(samples, namespace, names.POD_READINESS)
        .groupBy("ts")
        .agg(F.sum("value").alias("ready_pods"))
    )
    return totals.withColumn("status", READY_POD_COLOURS.of(F.col("ready_pods")))


def active_alerts(
    samples: DataFrame, namespace: str, time_range: tuple[int, int] | None
) -> DataFrame:
    """Count firing alerts at each step of ``time_range`` (epoch microseconds), filling empty steps with 0."""
    start, end = time_range or (0, -1)
    steps = samples.sparkSession.range(
        start + -start % STEP_MICROS, end + 1, STEP_MICROS
    )
    zero_counts = steps.select(
        F.timestamp_micros("id").alias("ts"), F.lit(0.0).alias("value")
    )
    firing = _resample_gauge(samples, namespace, names.ALERTS).filter(
        F.col("ts").between(timestamp_literal(start), timestamp_literal(end))
    )
    totals = (
        firing.select("ts", "value")
        .union(zero_counts)
        .groupBy("ts")
        .agg(F.sum("value").alias("active_alerts"))
    )
    return totals.withColumn("status", ALERT_COLOURS.of(F.col("active_alerts")))


def sum_cpu_rates(rates: DataFrame, *keys: str) -> DataFrame:
    """Sum per-series rates by ``keys`` into ``cpu_cores``, with the series count in ``n_series``."""
    return rates.groupBy(*keys).agg(
        F.sum("rate").alias("cpu_cores"), F.count("rate").alias("n_series")
    )


def sum_cpu_by_pod(samples: DataFrame, namespace: str) -> DataFrame:
    """Return CPU usage in cores per pod and time step."""
    return sum_cpu_rates(_compute_cpu_rates(samples, namespace), "pod", "ts")


def compute_cpu_pressure(samples: DataFrame, namespace: str) -> DataFrame:
    """Divide the namespace's CPU usage by its pod count at each time step and add a status colour."""
    cpu_usage = (
        _compute_cpu_rates(samples, namespace)
        .groupBy("ts")
        .agg(F.sum("rate").alias("cpu_cores"))
    )
    pod_counts = (
        _resample_gauge(samples, namespace, names.POD_INFO)
        .groupBy("ts")
        .agg(F.count("*").alias("n_pods"))
    )
    cpu_per_pod = F.col("cpu_cores") / F.col("n_pods")
    return cpu_usage.join(pod_counts, "ts").withColumns(
        {"cpu_per_pod": cpu_per_pod, "status": CPU_PRESSURE_COLOURS.of(cpu_per_pod)}
    )


def sum_memory_by_pod(samples: DataFrame, namespace: str) -> DataFrame:
    """Return working set memory per pod and time step, in bytes and megabytes."""
    totals = _sum_by_pod(samples, namespace, names.MEMORY_BYTES, "memory_bytes")
    return totals.withColumn("memory_mb", F.col("memory_bytes") / BYTES_PER_MB)


def sum_restarts_by_pod(samples: DataFrame, namespace: str) -> DataFrame:
    """Return cumulative container restarts per pod and time step; any restart flags the pod as ``unstable``."""
    totals = _sum_by_pod(samples, namespace, names.CONTAINER_RESTARTS, "restarts")
    return totals.withColumn("unstable", F.col("restarts") > 0)


def get_pod_status(samples: DataFrame, namespace: str, now: int) -> DataFrame:
    """Return each readiness series that has a value as of ``now`` (epoch microseconds), numbered by pod name."""
    recent_samples = samples.filter(
        F.col("ts").between(
            timestamp_literal(now - LOOKBACK_MICROS), timestamp_literal(now)
        )
        & is_valid_sample()
    )
    readiness = F.struct(
        "namespace",
        get_label("cluster").alias("cluster"),
        F.col("value").alias("ready"),
    )
    latest_readiness = (
        select_samples(recent_samples, namespace, names.POD_READINESS)
        .groupBy(*_SERIES_KEYS)
        .agg(F.max_by(readiness, "ts").alias("newest"))
        .select(*_SERIES_KEYS, "newest.*")
        .filter(F.isnotnull("ready"))
    )
    status = F.when(F.col("ready") < 1, "red").otherwise("green")
    numbered_df = add_row_numbers(latest_readiness, ["pod", "series_id"], "row_no")
    return numbered_df.select(
        "row_no", "pod", "namespace", "cluster", "ready", status.alias("status")
    )


def compute_slo_compliance(
    availability_df: DataFrame, target: float = AVAILABILITY_TARGET
) -> DataFrame:
    """Compare recorded availability with the SLO target per tick, including error budget and status colours."""
    sli = F.col("sli")
    budget_remaining = F.col("budget_remaining")
    return availability_df.select(
        "tick",
        sli,
        F.lit(target).alias("target"),
        (sli >= target).alias("compliant"),
        SLI_COLOURS.of(F.round(sli, 9)).alias("sli_status"),
        budget_remaining,
        BUDGET_REMAINING_COLOURS.of(F.round(budget_remaining, 9)).alias(
            "remaining_status"
        ),
        (1 - budget_remaining).alias("budget_consumed"),
        BUDGET_CONSUMED_COLOURS.of(F.round(1 - budget_remaining, 9)).alias(
            "consumed_status"
        ),
    )


def get_latest_panel_values(panel_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return each panel's latest (ts, value, status) with a non-null value, or nulls if it has none."""
    combined_df = reduce(
        DataFrame.union,
        [df.withColumn("panel", F.lit(panel)) for panel, df in panel_dfs.items()],
    )
    placeholders = combined_df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(panel_dfs))).alias("panel")
    )
    latest = F.max(
        F.when(F.isnotnull("value"), F.struct("ts", "value", "status"))
    ).alias("newest")
    return (
        combined_df.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("panel")
        .agg(latest)
        .select("panel", "newest.*")
    )


def fit_memory_trends(memory_df: DataFrame) -> DataFrame:
    """Fit a linear regression to memory usage per pod and 15-minute window; flag steady growth as ``leaking``."""
    memory_bytes = F.col("memory_bytes")
    elapsed_minutes = seconds_between("window_start", "ts") / MINUTE
    has_variance = F.min(memory_bytes) < F.max(memory_bytes)
    covariance = F.covar_pop(memory_bytes, elapsed_minutes)
    slope = F.try_divide(covariance, F.var_pop(elapsed_minutes))
    r_squared = F.try_divide(covariance * slope, F.var_pop(memory_bytes))
    is_leaking = (F.col("bytes_per_minute") > 0) & (F.col("r_squared") >= MIN_LEAK_FIT)
    return (
        memory_df.withColumn("window_start", floor_time("ts", TREND_SECONDS))
        .groupBy("pod", "window_start")
        .agg(
            F.count("*").alias("n_points"),
            F.when(has_variance, F.round(slope, 6))
            .otherwise(0.0)
            .alias("bytes_per_minute"),
            F.when(has_variance, F.round(r_squared, 6)).alias("r_squared"),
        )
        .filter(F.col("n_points") >= MIN_TREND_POINTS)
        .withColumn("leaking", is_leaking.eqNullSafe(True))
    )
