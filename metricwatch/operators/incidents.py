"""Analysis of confirmed incidents: score attribution and comparison with cluster alerts."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from metricwatch.functions.labels import get_label, or_unknown
from metricwatch.functions.times import HOUR, MICROS, floor_micros, add_seconds
from metricwatch.operators.grid import resample_to_grid
from metricwatch.operators.history import with_streaks
from metricwatch.operators.samples import select_samples
from metricwatch.sources.storage import materialize
from metricwatch.vocabulary import (
    ALERTS,
    BASE_COLUMNS,
    MODEL_FEATURES,
    ROLLING_COLUMNS,
    STEP_SECONDS,
)

CAUSE_METRICS = tuple(name for name in BASE_COLUMNS if name in MODEL_FEATURES)


def rank_causes(
    scored: DataFrame,
    score_fn: Callable[[DataFrame], DataFrame],
    scaler: Sequence[Row],
    required_hits: int,
) -> DataFrame:
    """Rank the metrics of each confirmed streak by the mean drop in anomaly score when the metric is ablated.

    ``scored`` has each tick's features plus ``anomaly_score`` and ``detected``, as added by ``score_fn``. Ablation
    replaces a metric and its rolling columns with the scaler's centers. Only hits (detected ticks) are rescored.
    """
    centers = {entry.feature: entry.center for entry in scaler}

    def ablate_metric(cause_no: int, metric: str) -> Column:
        ablated_features = centers.keys() & {metric, *ROLLING_COLUMNS[metric]}
        values = [
            (
                F.lit(centers[name])
                if name in ablated_features
                else F.col("features")[name]
            )
            for name in MODEL_FEATURES
        ]
        return F.struct(
            F.lit(cause_no).alias("cause_no"),
            F.col("features")[metric].alias("value"),
            *[value.alias(name) for name, value in zip(MODEL_FEATURES, values)],
        )

    features = F.when(F.col("detected"), F.struct(*MODEL_FEATURES)).alias("features")
    ticks = scored.select(
        "tick", "pod", "detected", F.col("anomaly_score").alias("original"), features
    )
    hits = with_streaks(ticks, ["pod"], "tick", "detected").filter("detected")
    ablations = F.inline(
        F.array(*[ablate_metric(*cause) for cause in enumerate(CAUSE_METRICS)])
    )
    rank_window = Window.partitionBy("pod", "first_hit").orderBy(
        F.desc("score_drop"), "cause_no"
    )
    return (
        score_fn(
            hits.select(
                "pod", F.col("streak_start").alias("first_hit"), "original", ablations
            )
        )
        .groupBy("pod", "first_hit", "cause_no")
        .agg(
            F.round(F.avg(F.col("original") - F.col("anomaly_score")), 6).alias(
                "score_drop"
            ),
            F.count_if(~F.col("detected")).alias("n_cleared"),
            F.max("value").alias("peak_value"),
            F.count("*").alias("n_hits"),
        )
        .filter(F.col("n_hits") >= required_hits)
        .withColumns(
            {
                "metric": F.lit(list(CAUSE_METRICS))[F.col("cause_no")],
                "cause_rank": F.row_number().over(rank_window),
            }
        )
        .select(
            "pod",
            "first_hit",
            "metric",
            "score_drop",
            "n_cleared",
            "peak_value",
            "cause_rank",
        )
    )


def find_firing_intervals(samples: DataFrame, namespace: str) -> DataFrame:
    """Return the contiguous firing intervals per pod and alert, as grid times ``fired_at`` to ``last_firing``."""
    alert_samples = select_samples(samples, namespace, ALERTS).withColumn(
        "alertname", or_unknown(get_label("alertname"))
    )
    firing_ticks = (
        resample_to_grid(alert_samples, ["series_id", "pod", "alertname"])
        .select("pod", "alertname", "ts")
        .distinct()
    )
    return (
        with_streaks(
            firing_ticks.withColumn("firing", F.lit(True)),
            ["pod", "alertname"],
            "ts",
            "firing",
            STEP_SECONDS,
        )
        .groupBy("pod", "alertname", F.col("streak_start").alias("fired_at"))
        .agg(F.max("ts").alias("last_firing"))
    )


def match_alerts(
    alerts: DataFrame, episodes: DataFrame, interval_seconds: int
) -> DataFrame:
    """Full outer join alerts and incidents on pod and overlapping time intervals.

    Both sides are exploded into hourly buckets, and each pair is kept only in the bucket where its overlap begins.
    This avoids a per-pod cross join of alerts and incidents.
    """

    def hour_bucket(timestamp: Column | str) -> Column:
        return floor_micros(F.unix_micros(timestamp), HOUR)

    def explode_to_hours(
        intervals: DataFrame, start: str, end: Column | str
    ) -> DataFrame:
        return intervals.withColumn(
            "hour",
            F.explode(
                F.sequence(hour_bucket(start), hour_bucket(end), F.lit(HOUR * MICROS))
            ),
        )

    alerts = materialize(alerts)
    incidents = materialize(episodes.select("pod", "confirmed_at", "last_hit"))
    incident_end = add_seconds("last_hit", interval_seconds)
    matched = (
        explode_to_hours(alerts, "fired_at", "last_firing")
        .join(
            explode_to_hours(incidents, "confirmed_at", incident_end), ["pod", "hour"]
        )
        .filter(
            (F.col("confirmed_at") <= F.col("last_firing"))
            & (F.col("fired_at") < incident_end)
        )
        .filter(F.col("hour") == hour_bucket(F.greatest("fired_at", "confirmed_at")))
        .select(
            *alerts.columns,
            "confirmed_at",
            "last_hit",
            F.lit("both").alias("outcome"),
            (F.unix_seconds("fired_at") - F.unix_seconds("confirmed_at")).alias(
                "lead_seconds"
            ),
        )
    )
    result = matched
    for intervals, outcome in ((alerts, "alert_only"), (incidents, "detector_only")):
        unmatched = intervals.join(matched, intervals.columns, "anti").withColumn(
            "outcome", F.lit(outcome)
        )
        result = result.unionByName(unmatched, allowMissingColumns=True)
    return result
