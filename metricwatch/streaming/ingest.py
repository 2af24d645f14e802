"""Streaming ingestion jobs that incrementally update tables from scrapes, points and responses.

Jobs that must not drop late rows use the table itself as state: each micro-batch appends a delta, and
the deltas are merged on read by an idempotent, order-independent rule.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.functions.labels import get_label, or_unknown, matches_metric
from metricwatch.functions.times import HOUR, floor_time, seconds_between
from metricwatch.operators.counters import compute_live_counter_rates
from metricwatch.operators.grid import is_valid_sample
from metricwatch.operators.panels import sum_cpu_rates
from metricwatch.operators.samples import fill_missing_pod_names
from metricwatch.sources.deltas import DeltaFolder
from metricwatch.sources.responses import check_responses, invalid_responses, points_of
from metricwatch.sources.sinks import (
    deduplicate_by_precedence,
    build_partition_filter,
    quarantine,
    read_table_or_empty,
    replace_partitions,
)
from metricwatch.sources.storage import materialize
from metricwatch.sources.tables import table_path
from metricwatch.streaming.flow import DEFAULT_TRIGGER_SETTINGS, Flow, TriggerSettings
from metricwatch.vocabulary import (
    CPU_SECONDS,
    DETECTION_SECONDS,
    LOOKBACK_SECONDS,
    NAMESPACE,
    POD_READINESS,
)

__all__ = [
    "stream_cpu_rate",
    "stream_response_upsert",
    "stream_late_points",
    "stream_pod_state",
]

CPU_RATES = "live_cpu_rates"
CURRENT_POINTS = "current_points"
INVALID_RESPONSES = "invalid_responses"
DELIVERIES = "point_deliveries"
LATENESS = "feed_lateness"
POD_STATES = "pod_states"

_POINT_KEYS = ("pod", "ts", "metric")
_POD_KEYS = ("cluster", "namespace", "pod")
_CURRENT_POINT_SCHEMA = "pod string, ts timestamp, metric string, value double, response_id bigint, received_at timestamp"
_DELIVERY_SCHEMA = "pod string, ts timestamp, metric string, hour bigint, first_received timestamp, last_received timestamp"
_LATENESS_SCHEMA = (
    "window_start timestamp, metric string, n_points bigint, n_prompt bigint, n_late bigint, n_too_late bigint, "
    "n_redelivered bigint, max_delay_seconds double"
)
_POD_STATE_SCHEMA = (
    "cluster string, namespace string, pod string, first_seen timestamp, last_seen timestamp, ready double, "
    "series_id bigint"
)


def stream_cpu_rate(
    spark: SparkSession,
    data_dir: str,
    *,
    namespace: str = NAMESPACE,
    interval_seconds: int = DETECTION_SECONDS,
    pace: TriggerSettings = DEFAULT_TRIGGER_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Append each pod's five-minute CPU rate at every tick, using the scrapes received by that tick."""
    with Flow(spark, data_dir, output, pace) as flow:
        columns = ("series_id", "pod", "ts", "value")
        is_cpu = matches_metric(CPU_SECONDS, namespace)
        samples_df = fill_missing_pod_names(
            flow.ticking("metric_samples", CPU_RATES, interval_seconds, columns, is_cpu)
        )
        rates_df = compute_live_counter_rates(
            samples_df, ["series_id", "pod"], interval_seconds
        )
        flow.append(
            sum_cpu_rates(rates_df, "tick", "pod").filter(F.col("n_series") > 0),
            CPU_RATES,
        )
    return flow.read(CPU_RATES)


def current_points(spark: SparkSession, output: str) -> DeltaFolder:
    """Open the table that ``stream_response_upsert`` maintains under ``output``."""
    keep_latest = partial(
        deduplicate_by_precedence,
        keys=_POINT_KEYS,
        precedence=["received_at", "response_id", "value"],
    )
    return DeltaFolder(
        spark, table_path(output, CURRENT_POINTS), _CURRENT_POINT_SCHEMA, keep_latest
    )


def stream_response_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    pace: TriggerSettings = DEFAULT_TRIGGER_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Upsert points from incoming range responses, deduplicating points from overlapping ranges.

    The latest response takes precedence, even if its value is null. Invalid responses are quarantined.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        checked_df = materialize(check_responses(batch_df))
        quarantine(
            invalid_responses(checked_df),
            f"{flow.path(INVALID_RESPONSES)}/batch={batch_id}",
        )
        points_table.upsert(
            points_of(checked_df, "metric", "response_id", "received_at"), batch_id
        )

    with Flow(spark, data_dir, output, pace) as flow:
        points_table = current_points(spark, flow.output)
        flow.each_batch(flow.arrivals("range_responses"), CURRENT_POINTS, upsert_batch)
    return points_table.read()


def _aggregate_delivery_times(arrivals: DataFrame) -> DataFrame:
    agg_exprs = F.min("first_received").alias("first_received"), F.max(
        "last_received"
    ).alias("last_received")
    # Sort by hour so that recomputing one hour can skip the rest of a compacted file.
    return (
        arrivals.groupBy(*_POINT_KEYS, "hour")
        .agg(*agg_exprs)
        .sortWithinPartitions("hour")
    )


def _aggregate_lateness(deliveries_df: DataFrame) -> DataFrame:
    delay = seconds_between("ts", "first_received")
    return deliveries_df.groupBy(
        "hour", floor_time("ts", LOOKBACK_SECONDS).alias("window_start"), "metric"
    ).agg(
        F.count("*").alias("n_points"),
        F.count_if(delay <= DETECTION_SECONDS).alias("n_prompt"),
        F.count_if((delay > DETECTION_SECONDS) & (delay <= LOOKBACK_SECONDS)).alias(
            "n_late"
        ),
        F.count_if(delay > LOOKBACK_SECONDS).alias("n_too_late"),
        F.count_if(F.col("last_received") > F.col("first_received")).alias(
            "n_redelivered"
        ),
        F.max(delay).alias("max_delay_seconds"),
    )


def stream_late_points(
    spark: SparkSession,
    data_dir: str,
    *,
    pace: TriggerSettings = DEFAULT_TRIGGER_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Track the live feed's lateness, including how many points arrive after the detector's lookback window.

    Stores each point's first and last arrival times by hour, and recomputes the hours affected by each batch.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        arrivals_df = batch_df.select(
            *_POINT_KEYS,
            F.col("received_at").alias("first_received"),
            F.col("received_at").alias("last_received"),
            # Use epoch seconds so that partition directory names don't depend on the time zone.
            F.unix_seconds(floor_time("ts", HOUR)).alias("hour"),
        )
        deliveries_table.upsert(arrivals_df, batch_id)
        affected_hours_df = deliveries_table.read(
            build_partition_filter(arrivals_df, "hour")
        )
        replace_partitions(
            _aggregate_lateness(affected_hours_df),
            flow.path(LATENESS),
            "hour",
            writers=1,
        )

    with Flow(spark, data_dir, output, pace) as flow:
        deliveries_table = DeltaFolder(
            spark, flow.path(DELIVERIES), _DELIVERY_SCHEMA, _aggregate_delivery_times
        )
        flow.each_batch(
            flow.arrivals("live_points").drop("value"), LATENESS, upsert_batch
        )
    return read_table_or_empty(spark, flow.path(LATENESS), _LATENESS_SCHEMA)


def _get_latest_readiness(readings: DataFrame) -> DataFrame:
    latest_reading = F.max(F.struct("last_seen", "series_id", "ready")).alias("newest")
    pods_df = readings.groupBy(*_POD_KEYS).agg(
        F.min("first_seen").alias("first_seen"), latest_reading
    )
    return pods_df.select(*_POD_KEYS, "first_seen", "newest.*")


def _open_pod_state_table(spark: SparkSession, output: str) -> DeltaFolder:
    return DeltaFolder(
        spark, table_path(output, POD_STATES), _POD_STATE_SCHEMA, _get_latest_readiness
    )


def pod_states(spark: SparkSession, output: str) -> DataFrame:
    """Read the table that ``stream_pod_state`` maintains under ``output``."""
    ready = F.col("ready")
    state = (
        F.when(ready.isNull(), "gone").when(ready >= 1, "ready").otherwise("not_ready")
    )
    return (
        _open_pod_state_table(spark, output)
        .read()
        .withColumn("state", state)
        .drop("series_id")
    )


def stream_pod_state(
    spark: SparkSession,
    data_dir: str,
    *,
    pace: TriggerSettings = DEFAULT_TRIGGER_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Maintain a table of every pod's last known readiness; an older scrape never replaces a newer one."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        per_series_df = batch_df.groupBy(*_POD_KEYS, "series_id").agg(
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
            F.max_by("value", "ts").alias("ready"),
        )
        pod_state_table.upsert(per_series_df, batch_id)

    key_exprs = {
        "cluster": or_unknown(get_label("cluster")),
        "namespace": or_unknown("namespace"),
        "pod": or_unknown("pod"),
    }
    with Flow(spark, data_dir, output, pace) as flow:
        pod_state_table = _open_pod_state_table(spark, flow.output)
        readiness_df = flow.arrivals("metric_samples").filter(
            matches_metric(POD_READINESS, None) & is_valid_sample()
        )
        flow.each_batch(
            readiness_df.withColumns(key_exprs).select(
                *_POD_KEYS, "series_id", "ts", "value"
            ),
            POD_STATES,
            upsert_batch,
        )
    return pod_states(spark, flow.output)
