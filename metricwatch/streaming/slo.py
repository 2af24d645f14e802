"""Streaming jobs for the pod availability SLI, its SLO alert and its join with detected anomalies."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from metricwatch.functions.times import MICROS
from metricwatch.operators.availability import (
    AVAILABILITY_TARGET,
    HOLD_SECONDS,
    POD_AVAILABILITY,
    record_availability,
)
from metricwatch.operators.budgets import with_budget_impact
from metricwatch.operators.detection import DetectorSettings
from metricwatch.registry import PRODUCTION_MODEL, ModelSelector
from metricwatch.streaming.detect import EVENTS, LIVE, LiveDetector
from metricwatch.streaming.flow import DEFAULT_TRIGGER_SETTINGS, Flow, TriggerSettings
from metricwatch.streaming.state import track_breach
from metricwatch.vocabulary import NAMESPACE, RULE_SECONDS

__all__ = ["stream_sli", "stream_slo_alert", "stream_anomaly_slo"]

AVAILABILITY = "live_availability"
ALERT_CHANGES = "live_alert_changes"
IMPACTS = "live_anomaly_impacts"


def _append_availability(flow: Flow, namespace: str, target: float) -> None:
    columns = ("deployment_id", "ts", "namespace", "available", "desired")
    replicas_df = flow.ticking(
        "deployment_replicas",
        AVAILABILITY,
        RULE_SECONDS,
        columns,
        F.col("namespace") == namespace,
    )
    flow.append(
        record_availability(replicas_df, namespace, target, live=True), AVAILABILITY
    )


def stream_sli(
    spark: SparkSession,
    data_dir: str,
    *,
    namespace: str = NAMESPACE,
    target: float = AVAILABILITY_TARGET,
    pace: TriggerSettings = DEFAULT_TRIGGER_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Stream pod availability and its error budget, using the data received by each five-minute tick."""
    with Flow(spark, data_dir, output, pace) as flow:
        _append_availability(flow, namespace, target)
    return flow.read(AVAILABILITY)


def stream_slo_alert(
    spark: SparkSession,
    data_dir: str,
    *,
    namespace: str = NAMESPACE,
    target: float = AVAILABILITY_TARGET,
    hold_seconds: int = HOLD_SECONDS,
    pace: TriggerSettings = DEFAULT_TRIGGER_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Stream the availability alert's state transitions: pending, firing and resolved.

    The alert reads the availability table, which has twelve rows per hour regardless of fleet size.
    A missing tick or an undefined ratio resolves a breach.
    """
    update_state = partial(
        track_breach,
        target=target,
        period=RULE_SECONDS * MICROS,
        hold=hold_seconds * MICROS,
    )
    with Flow(spark, data_dir, output, pace) as flow:
        _append_availability(flow, namespace, target)
        transitions_df = (
            flow.with_clock(flow.follow(AVAILABILITY), "tick", ALERT_CHANGES)
            .select(
                F.lit(POD_AVAILABILITY).alias("slo"),
                F.unix_micros("tick").alias("tick"),
                "sli",
            )
            .groupBy("slo")
            .applyInPandasWithState(
                update_state,
                "active_since bigint, state string, ts bigint, sli double",
                "active_since bigint, last_tick bigint",
                "append",
                GroupStateTimeout.NoTimeout,
            )
        )
        timestamp_columns = {
            name: F.timestamp_micros(name) for name in ("active_since", "ts")
        }
        flow.append(
            transitions_df.withColumns(timestamp_columns), ALERT_CHANGES, partitions=1
        )
    return flow.read(ALERT_CHANGES)


def stream_anomaly_slo(
    spark: SparkSession,
    data_dir: str,
    *,
    model: ModelSelector = PRODUCTION_MODEL,
    settings: DetectorSettings = LIVE,
    namespace: str = NAMESPACE,
    target: float = AVAILABILITY_TARGET,
    join_spread: int = 4,
    pace: TriggerSettings = DEFAULT_TRIGGER_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Join confirmed anomalies with availability so each alert shows whether the error budget is being consumed.

    The stream-stream join waits for the slower input, so the result does not depend on which one is ahead.
    ``join_spread`` is the number of tasks that each tick's anomalies are distributed across.
    """
    with Flow(spark, data_dir, output, pace) as flow:
        LiveDetector(flow, model, settings)
        _append_availability(flow, namespace, target)
        anomalies_df = flow.with_watermark(flow.follow(EVENTS), "tick", IMPACTS).where(
            "is_anomaly"
        )
        availability_df = flow.with_watermark(
            flow.follow(AVAILABILITY), "tick", IMPACTS
        )
        impacts_df = with_budget_impact(
            anomalies_df,
            availability_df,
            settings.interval_seconds,
            target,
            join_spread,
        )
        flow.append(impacts_df, IMPACTS)
    return flow.read(IMPACTS)
