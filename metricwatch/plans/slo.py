"""Service-level objective (SLO) jobs: SLI recording, alerting and error budget tracking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.functions.times import utc_date
from metricwatch.operators import availability, budgets, requests
from metricwatch.operators.availability import AVAILABILITY_TARGET, HOLD_SECONDS
from metricwatch.sources.sinks import make_upsert_merge, upsert
from metricwatch.sources.storage import resolve_output_dir
from metricwatch.sources.tables import ALL_TIME, Period, read_table, table_path
from metricwatch.vocabulary import LOOKBACK_SECONDS, NAMESPACE

__all__ = [
    "slo_rules",
    "slo_breach_alert",
    "http_availability",
    "http_latency_p95",
    "burn_rate_alerts",
    "rolling_budget",
    "slo_budget_report",
    "budget_by_deployment",
    "deployment_breaches",
]


def _read_replica_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "deployment_replicas")


def _upsert_series(
    series_df: DataFrame,
    namespace: str,
    output: str | None,
    table_name: str,
    time: str = "tick",
) -> DataFrame:
    """Upsert on namespace and time into a month-partitioned table and return all rows for the namespace."""
    path = table_path(resolve_output_dir(series_df.sparkSession, output), table_name)
    updates_df = series_df.withColumns(
        {"namespace": F.lit(namespace), "month": F.trunc(utc_date(time), "month")}
    )
    stored_df = upsert(updates_df, path, "month", make_upsert_merge("namespace", time))
    return stored_df.filter(F.col("namespace") == namespace).select(series_df.columns)


def _compute_slis(spark: SparkSession, data_dir: str, namespace: str) -> DataFrame:
    http_samples = read_table(spark, data_dir, "http_samples")
    return budgets.build_sli_series(
        availability.record_availability(
            _read_replica_counts(spark, data_dir), namespace
        ),
        requests.record_success(http_samples, namespace),
        requests.record_latency(http_samples, namespace),
        namespace,
    )


def slo_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    namespace: str = NAMESPACE,
    target: float = AVAILABILITY_TARGET,
    period: Period = ALL_TIME,
    output: str | None = None,
) -> DataFrame:
    """Record pod availability and its error budget every five minutes; reruns overwrite matching ticks."""
    replica_counts = period.select(
        _read_replica_counts(spark, data_dir), lookback_seconds=LOOKBACK_SECONDS
    )
    availability_df = period.select(
        availability.record_availability(replica_counts, namespace, target), "tick"
    )
    return period.select(
        _upsert_series(availability_df, namespace, output, "availability"), "tick"
    )


def slo_breach_alert(
    spark: SparkSession,
    data_dir: str,
    *,
    namespace: str = NAMESPACE,
    target: float = AVAILABILITY_TARGET,
    hold_seconds: int = HOLD_SECONDS,
    output: str | None = None,
) -> DataFrame:
    """Record the states of the alert that fires when pod availability stays below target for ``hold_seconds``."""
    availability_df = availability.record_availability(
        _read_replica_counts(spark, data_dir), namespace, target
    )
    alert_states = availability.compute_alert_states(
        availability_df, target, hold_seconds
    )
    return _upsert_series(alert_states, namespace, output, "alert_states", time="ts")


def http_availability(
    spark: SparkSession,
    data_dir: str,
    *,
    namespace: str = NAMESPACE,
    target: float = requests.SUCCESS_TARGET,
    output: str | None = None,
) -> DataFrame:
    """Record each service's request success rate against its target every five minutes."""
    success_df = requests.record_success(
        read_table(spark, data_dir, "http_samples"), namespace, target
    )
    return _upsert_series(success_df, namespace, output, "http_availability")


def http_latency_p95(
    spark: SparkSession,
    data_dir: str,
    *,
    namespace: str = NAMESPACE,
    fast_seconds: float = requests.LATENCY_THRESHOLD_SECONDS,
    output: str | None = None,
) -> DataFrame:
    """Record each service's p95 latency and fraction of requests within ``fast_seconds``, from histogram buckets."""
    latency_df = requests.record_latency(
        read_table(spark, data_dir, "http_samples"), namespace, fast_seconds
    )
    return _upsert_series(latency_df, namespace, output, "http_latency")


def burn_rate_alerts(
    spark: SparkSession, data_dir: str, *, namespace: str = NAMESPACE
) -> DataFrame:
    """Evaluate error budget burn rate alerts for all three SLOs: critical for fast burn, warning for slow burn."""
    return budgets.compute_burn_rates(_compute_slis(spark, data_dir, namespace))


def rolling_budget(
    spark: SparkSession,
    data_dir: str,
    *,
    namespace: str = NAMESPACE,
    target: float = AVAILABILITY_TARGET,
) -> DataFrame:
    """Compute error budget consumption for pod availability over a trailing 30-day window."""
    availability_df = availability.record_availability(
        _read_replica_counts(spark, data_dir), namespace, target
    )
    return budgets.compute_trailing_budget(availability_df, target)


def slo_budget_report(
    spark: SparkSession, data_dir: str, *, namespace: str = NAMESPACE
) -> DataFrame:
    """Report attainment and error budget minutes for all three SLOs over the last 30 days."""
    return budgets.build_budget_report(_compute_slis(spark, data_dir, namespace))


def budget_by_deployment(
    spark: SparkSession, data_dir: str, *, namespace: str = NAMESPACE
) -> DataFrame:
    """Attribute each day's pod availability shortfall to the deployments with unavailable replicas."""
    return availability.attribute_shortfall(
        _read_replica_counts(spark, data_dir), namespace
    )


def deployment_breaches(
    spark: SparkSession,
    data_dir: str,
    *,
    target: float = AVAILABILITY_TARGET,
    hold_seconds: int = HOLD_SECONDS,
) -> DataFrame:
    """Evaluate the availability alert per deployment and list all breaches, including those too short to fire."""
    return availability.find_breaches(
        _read_replica_counts(spark, data_dir), target, hold_seconds
    )
