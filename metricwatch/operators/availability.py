"""Pod availability SLI (ratio of available to desired replicas) and its alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricwatch.functions.numbers import clamp_to_unit_interval, ratio_or_zero
from metricwatch.functions.times import (
    DAY,
    MICROS,
    MINUTE,
    grid_between,
    add_seconds,
    utc_date,
)
from metricwatch.operators.grid import explode_to_ticks, build_hourly_chunks
from metricwatch.operators.history import with_streaks
from metricwatch.sources.storage import broadcast_if_small, materialize
from metricwatch.vocabulary import (
    LOOKBACK_SECONDS,
    NAMESPACE,
    RULE_SECONDS,
    STEP_SECONDS,
)

POD_AVAILABILITY = "pod-availability"
AVAILABILITY_TARGET = 0.995
ALERT_NAME = "PodAvailabilitySLOBreach"
HOLD_SECONDS = 120
TICK_MINUTES = RULE_SECONDS // MINUTE


def _filter_successful(readings: DataFrame) -> DataFrame:
    return readings.filter(F.isnotnull("available") & F.isnotnull("desired"))


def _replicas_at_ticks(
    readings: DataFrame, namespace: str, arrival_col: str | None, *columns: str
) -> DataFrame:
    """Return each deployment's latest successful reading in the five-minute lookback of each rule tick."""
    latest_aggs = [
        F.max_by(name, "ts").alias(name) for name in ("available", "desired", *columns)
    ]
    namespace_readings = _filter_successful(readings).filter(
        F.col("namespace") == namespace
    )
    return (
        explode_to_ticks(namespace_readings, RULE_SECONDS, arrival_col)
        .groupBy("tick", "deployment_id")
        .agg(*latest_aggs)
    )


def record_availability(
    readings: DataFrame,
    namespace: str = NAMESPACE,
    target: float = AVAILABILITY_TARGET,
    live: bool = False,
) -> DataFrame:
    """Compute replica totals, their ratio (``sli``) and the error budget for each five-minute tick.

    With ``live``, each tick uses only readings received by that time. This mode also supports streams
    with a watermark on ``received_at``. The ratios are null when the desired replica count is zero.
    """
    if not 0 < target < 1:
        raise ValueError("target must be between 0 and 1")
    sli = F.col("sli")
    budget_remaining = F.when(sli <= target, 0.0).otherwise(
        clamp_to_unit_interval(1 - F.col("unavailability") / (1 - target))
    )
    return (
        _replicas_at_ticks(readings, namespace, "received_at" if live else None)
        .groupBy("tick")
        .agg(
            F.count("*").alias("n_deployments"),
            *[F.sum(name).alias(name) for name in ("available", "desired")],
        )
        .withColumn("sli", F.try_divide("available", "desired"))
        .withColumn("unavailability", clamp_to_unit_interval(1 - sli))
        .withColumn("budget_remaining", budget_remaining)
    )


def compute_alert_states(
    availability: DataFrame,
    target: float = AVAILABILITY_TARGET,
    hold_seconds: int = HOLD_SECONDS,
) -> DataFrame:
    """Compute the availability alert state ('inactive', 'pending' or 'firing') every 15 seconds.

    Each recorded value is forward-filled until the next rule tick. A missing tick ends a breach.
    """
    breached = F.col("breached")
    tick = F.unix_micros("tick")
    slo_columns = {"slo": F.lit(POD_AVAILABILITY), "breached": F.col("sli") < target}
    ticks = availability.select("tick", "sli").withColumns(slo_columns)
    evaluation_times = grid_between(
        tick, tick + (RULE_SECONDS * MICROS - 1), STEP_SECONDS
    )
    hold_elapsed = F.col("ts") >= add_seconds("streak_start", hold_seconds)
    description = F.format_string(
        "Pod availability is %.2f%%, short of its objective.", F.col("sli") * 100
    )
    return (
        with_streaks(
            ticks,
            ["slo"],
            "tick",
            "breached",
            max_gap_seconds=RULE_SECONDS,
            slice_seconds=DAY,
        )
        .withColumn("description", F.when(breached, description))
        .withColumn("ts", F.explode(evaluation_times))
        .withColumn("ts", F.timestamp_micros("ts"))
        .select(
            "ts",
            F.lit(ALERT_NAME).alias("alert"),
            F.when(breached & hold_elapsed, "firing")
            .when(breached, "pending")
            .otherwise("inactive")
            .alias("state"),
            F.when(breached, F.col("streak_start")).alias("active_since"),
            F.lit("critical").alias("severity"),
            "slo",
            "sli",
            "description",
        )
    )


def attribute_shortfall(readings: DataFrame, namespace: str = NAMESPACE) -> DataFrame:
    """Compute the replica shortfall and resulting downtime per day and deployment.

    Surplus replicas in one deployment do not offset a shortfall in another.
    """
    replicas = materialize(_replicas_at_ticks(readings, namespace, None, "deployment"))
    totals = broadcast_if_small(
        replicas.groupBy("tick").agg(F.sum("desired").alias("all_desired"))
    )
    shortfall = F.greatest(
        F.col("desired").cast("bigint") - F.col("available"), F.lit(0)
    )
    return (
        replicas.join(totals, "tick")
        .groupBy(utc_date("tick").alias("day"), "deployment_id")
        .agg(
            F.max_by("deployment", "tick").alias("deployment"),
            F.count("*").alias("n_ticks"),
            F.count_if(shortfall > 0).alias("short_ticks"),
            F.sum(shortfall * TICK_MINUTES).alias("missing_replica_minutes"),
            F.sum(ratio_or_zero(shortfall * TICK_MINUTES, "all_desired")).alias(
                "downtime_minutes"
            ),
        )
    )


def find_breaches(
    readings: DataFrame,
    target: float = AVAILABILITY_TARGET,
    hold_seconds: int = HOLD_SECONDS,
) -> DataFrame:
    """Find each deployment's SLO breaches and the time, if any, at which each would have fired an alert.

    A breach ends at a healthy reading or after five minutes with no readings.
    """
    ts, ratio = F.col("ts"), F.col("ratio")
    ratios = _filter_successful(readings).withColumn(
        "ratio", F.when(F.col("desired") > 0, F.try_divide("available", "desired"))
    )
    # Healthy readings only matter if they can end a breach, so drop most of them before exploding the chunk.
    relevant_readings_sql = f"filter(chunk, (reading, i) -> i = 0 OR least(reading.ratio, chunk[i - 1].ratio) < {target}D)"
    flagged_readings = (
        build_hourly_chunks(
            ratios, ["deployment_id"], ["ratio", "namespace", "deployment"]
        )
        .selectExpr("deployment_id", f"inline({relevant_readings_sql})")
        .withColumns({"ts": F.timestamp_micros("at"), "breached": ratio < target})
    )
    return (
        with_streaks(
            flagged_readings,
            ["deployment_id"],
            "ts",
            "breached",
            max_gap_seconds=LOOKBACK_SECONDS,
        )
        .filter("breached")
        .groupBy("deployment_id", F.col("streak_start").alias("started_at"))
        .agg(
            F.min_by("namespace", ts).alias("namespace"),
            F.min_by("deployment", ts).alias("deployment"),
            F.min(F.when(ts >= add_seconds("streak_start", hold_seconds), ts)).alias(
                "fired_at"
            ),
            F.max(ts).alias("last_breach_at"),
            F.count("*").alias("n_readings"),
            F.min(ratio).alias("worst_ratio"),
        )
    )
