"""Jobs that replay the detector over historical data and build on-call reports from its events.

The reports either replay the live feed or read an event table written by any detector at the ``events`` path.
"""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.functions.times import to_epoch_micros, utc_date
from metricwatch.operators import budgets, detection, incidents
from metricwatch.operators.availability import record_availability
from metricwatch.operators.detection import (
    DEFAULT_SEVERITY_THRESHOLD,
    EVENT_COLUMNS,
    EVENT_SCHEMA,
    DetectorSettings,
)
from metricwatch.operators.features import LATEST_VALUE_AGG, pivot_metrics
from metricwatch.operators.samples import build_pod_metric_matrix
from metricwatch.operators.ticks import build_historical_features
from metricwatch.registry import PRODUCTION_MODEL, Model, ModelSelector
from metricwatch.sources.sinks import replace_partitions
from metricwatch.sources.storage import (
    broadcast_if_small,
    materialize,
    resolve_output_dir,
)
from metricwatch.sources.tables import Period, read_table, table_path, filter_time_range
from metricwatch.vocabulary import LOOKBACK_SECONDS, NAMESPACE

__all__ = [
    "detect_replay",
    "detect_from_scrapes",
    "feature_drift",
    "detection_report",
    "confirmed_summary",
    "anomaly_episodes",
    "anomaly_causes",
    "alert_lead_time",
    "confirmation_tuning",
    "anomaly_slo_impact",
    "incident_priority",
]

REPLAY_SETTINGS = DetectorSettings(severity_threshold=DEFAULT_SEVERITY_THRESHOLD)


def _build_metric_matrix(points: DataFrame) -> DataFrame:
    return pivot_metrics(points, ["pod"], LATEST_VALUE_AGG)


def _read_live_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build_metric_matrix(read_table(spark, data_dir, "live_points"))


def _score_ticks(
    matrix_df: DataFrame, model: Model, settings: DetectorSettings
) -> DataFrame:
    return model.score(
        build_historical_features(matrix_df, settings.interval_seconds)
    ).filter(F.isnotnull("anomaly_score"))


def _flag_hits(
    matrix_df: DataFrame, model: Model, settings: DetectorSettings
) -> DataFrame:
    return _score_ticks(matrix_df, model, settings).selectExpr(
        "tick", "pod", "anomaly_score", "detected AS hit"
    )


def _detect_events(
    matrix_df: DataFrame, model: Model, settings: DetectorSettings
) -> DataFrame:
    return detection.confirm_hits(_flag_hits(matrix_df, model, settings), settings)


def _detect_events_in_period(
    points: DataFrame, period: Period, model: Model, settings: DetectorSettings
) -> DataFrame:
    """Return the detection events for a period, matching those from a full-history replay.

    Earlier points are scored only for pods whose first tick in the period is a hit, as only they can be mid-streak.
    """
    points_with_lookback_df = period.select(points, lookback_seconds=LOOKBACK_SECONDS)
    hits_df = period.select(
        _flag_hits(_build_metric_matrix(points_with_lookback_df), model, settings),
        "tick",
    )
    if period.since:
        hits_df = materialize(hits_df)
        history_end_micros = to_epoch_micros(period.since) - 1
        initial_hit_pods_df = (
            hits_df.groupBy("pod")
            .agg(F.min_by("hit", "tick").alias("hit"))
            .filter("hit")
        )
        history_df = filter_time_range(points, None, history_end_micros).join(
            broadcast_if_small(initial_hit_pods_df), "pod", "semi"
        )
        hits_df = hits_df.union(
            filter_time_range(
                _flag_hits(_build_metric_matrix(history_df), model, settings),
                None,
                history_end_micros,
                "tick",
            )
        )
    return period.select(detection.confirm_hits(hits_df, settings), "tick")


def _get_events(
    spark: SparkSession,
    data_dir: str,
    model: ModelSelector,
    settings: DetectorSettings,
    events: str | None = None,
    first_hits: bool = False,
) -> DataFrame:
    if events is None:
        return _detect_events(
            _read_live_matrix(spark, data_dir), model.load(spark, data_dir), settings
        )
    events_df = spark.read.schema(EVENT_SCHEMA).parquet(events)
    return detection.with_first_hits(events_df) if first_hits else events_df


def _save_events(events: DataFrame, output: str | None, table_name: str) -> DataFrame:
    path = table_path(resolve_output_dir(events.sparkSession, output), table_name)
    return replace_partitions(
        events.select(*EVENT_COLUMNS, utc_date("tick").alias("day")), path, "day"
    )


def _compute_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    return record_availability(read_table(spark, data_dir, "deployment_replicas"))


def detect_replay(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
    model: ModelSelector = PRODUCTION_MODEL,
    settings: DetectorSettings = REPLAY_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Replay the detector in one batch, including late and revised points; reruns overwrite their day partitions.

    Replaying a range of UTC days produces the same events and hit counts for those days as a full-history replay.
    """
    since, until = (
        day and datetime.combine(day, time_of_day)
        for day, time_of_day in ((first_day, time.min), (last_day, time.max))
    )
    period = Period(since, until)
    points = read_table(spark, data_dir, "live_points")
    events_df = _detect_events_in_period(
        points, period, model.load(spark, data_dir), settings
    )
    return period.select(
        _save_events(events_df, output, "replayed_events"), "tick"
    ).drop("day")


def detect_from_scrapes(
    spark: SparkSession,
    data_dir: str,
    *,
    namespace: str = NAMESPACE,
    model: ModelSelector = PRODUCTION_MODEL,
    settings: DetectorSettings = REPLAY_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Run the detector over raw scrapes, for namespaces and time ranges not covered by a live feed."""
    matrix_df = build_pod_metric_matrix(
        read_table(spark, data_dir, "metric_samples"), namespace
    )
    return _save_events(
        _detect_events(matrix_df, model.load(spark, data_dir), settings),
        output,
        "scrape_events",
    ).drop("day")


def feature_drift(
    spark: SparkSession, data_dir: str, *, model: ModelSelector = PRODUCTION_MODEL
) -> DataFrame:
    """Compute hourly drift of the live features from the training distribution, to indicate when to retrain."""
    scaler = model.load(spark, data_dir).entry.scaler
    return detection.compute_hourly_drift(
        build_historical_features(_read_live_matrix(spark, data_dir)), scaler
    )


def detection_report(
    spark: SparkSession,
    data_dir: str,
    *,
    events: str | None = None,
    model: ModelSelector = PRODUCTION_MODEL,
    settings: DetectorSettings = REPLAY_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Write the detection log as text, sorted by tick and descending score across files in filename order."""
    lines_df = detection.format_log_lines(
        _get_events(spark, data_dir, model, settings, events)
    )
    text_df = lines_df.orderBy("tick", "line_no").select("line")
    text_df.write.mode("overwrite").text(
        f"{resolve_output_dir(spark, output)}/detection_log"
    )
    return lines_df


def confirmed_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    events: str | None = None,
    model: ModelSelector = PRODUCTION_MODEL,
    settings: DetectorSettings = REPLAY_SETTINGS,
) -> DataFrame:
    """Summarise confirmed anomalies per tick for the on-call warning."""
    return detection.summarize_confirmed(
        _get_events(spark, data_dir, model, settings, events)
    )


def anomaly_episodes(
    spark: SparkSession,
    data_dir: str,
    *,
    events: str | None = None,
    model: ModelSelector = PRODUCTION_MODEL,
    settings: DetectorSettings = REPLAY_SETTINGS,
) -> DataFrame:
    """Aggregate detection events into one incident per confirmed streak, with its time to confirmation."""
    return detection.find_episodes(
        _get_events(spark, data_dir, model, settings, events, first_hits=True)
    )


def anomaly_causes(
    spark: SparkSession,
    data_dir: str,
    *,
    model: ModelSelector = PRODUCTION_MODEL,
    settings: DetectorSettings = REPLAY_SETTINGS,
) -> DataFrame:
    """Rank CPU, memory, network and restarts by their contribution to each confirmed incident's anomaly score."""
    loaded_model = model.load(spark, data_dir)
    scored_df = _score_ticks(_read_live_matrix(spark, data_dir), loaded_model, settings)
    return incidents.rank_causes(
        scored_df, loaded_model.score, loaded_model.entry.scaler, settings.required_hits
    )


def alert_lead_time(
    spark: SparkSession,
    data_dir: str,
    *,
    namespace: str = NAMESPACE,
    model: ModelSelector = PRODUCTION_MODEL,
    settings: DetectorSettings = REPLAY_SETTINGS,
) -> DataFrame:
    """Match detected incidents to the cluster's pod alerts, reporting lead times and unmatched rows on either side."""
    samples_df = read_table(spark, data_dir, "metric_samples")
    events_df = _detect_events(
        build_pod_metric_matrix(samples_df, namespace),
        model.load(spark, data_dir),
        settings,
    )
    alerts_df = incidents.find_firing_intervals(samples_df, namespace)
    return incidents.match_alerts(
        alerts_df, detection.find_episodes(events_df), settings.interval_seconds
    )


def confirmation_tuning(
    spark: SparkSession,
    data_dir: str,
    *,
    model: ModelSelector = PRODUCTION_MODEL,
    max_required_hits: int = 5,
) -> DataFrame:
    """Report suppressed alerts and confirmation delay for each required hit count."""
    return detection.tune_confirmation(
        _get_events(spark, data_dir, model, REPLAY_SETTINGS), max_required_hits
    )


def anomaly_slo_impact(
    spark: SparkSession,
    data_dir: str,
    *,
    events: str | None = None,
    model: ModelSelector = PRODUCTION_MODEL,
    settings: DetectorSettings = REPLAY_SETTINGS,
) -> DataFrame:
    """Report whether error budget was being consumed at the time of each confirmed anomaly."""
    anomalies_df = _get_events(spark, data_dir, model, settings, events).filter(
        "is_anomaly"
    )
    return budgets.with_budget_impact(
        anomalies_df, _compute_availability(spark, data_dir), settings.interval_seconds
    )


def incident_priority(
    spark: SparkSession,
    data_dir: str,
    *,
    events: str | None = None,
    model: ModelSelector = PRODUCTION_MODEL,
    settings: DetectorSettings = REPLAY_SETTINGS,
) -> DataFrame:
    """Rank incidents for triage by the error budget consumed during each one."""
    episodes_df = anomaly_episodes(
        spark, data_dir, events=events, model=model, settings=settings
    )
    return budgets.prioritize_incidents(
        episodes_df, _compute_availability(spark, data_dir), settings.interval_seconds
    )
