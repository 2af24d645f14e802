"""Convert anomaly scores to alerts: confirm hits, report each tick and aggregate streaks into incidents.

Two thresholds apply independently. The model threshold determines whether a score is a *hit*; the severity
threshold only sets its severity level. A confirmed anomaly can therefore have severity 'normal'.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from metricwatch.functions.grading import severity
from metricwatch.functions.labels import extract_workload
from metricwatch.functions.numbers import is_finite
from metricwatch.functions.times import (
    HOUR,
    MICROS,
    floor_time,
    seconds_between,
    format_utc,
)
from metricwatch.operators.history import with_streaks
from metricwatch.operators.ordering import add_row_numbers
from metricwatch.sources.storage import broadcast_if_small
from metricwatch.vocabulary import DETECTION_SECONDS

DEFAULT_SEVERITY_THRESHOLD = 0.5
TUNED_SEVERITY_THRESHOLD = 0.58
REQUIRED_HITS = 3
EVENT_COLUMNS = (
    "tick",
    "pod",
    "anomaly_score",
    "hit",
    "consecutive",
    "is_anomaly",
    "severity",
)
EVENT_SCHEMA = (
    "tick timestamp, pod string, anomaly_score double, hit boolean, consecutive bigint, is_anomaly boolean, "
    "severity string"
)

# Log tag for each severity, and the widths of the first two log fields.
_SEVERITY_TAGS = {
    "critical": "[CRITICAL]",
    "warning": "[WARNING]",
    "pending": "[PENDING]",
    "normal": "[OK]",
}
_TAG_WIDTH = 10
_NAME_WIDTH = 20

_OUTLIER_IQR_FACTOR = 2
_DRIFT_FRACTION_THRESHOLD = 0.25


@dataclass(frozen=True)
class DetectorSettings:
    """Scoring interval, warning threshold and number of consecutive hits required to confirm an anomaly."""

    interval_seconds: int = DETECTION_SECONDS
    severity_threshold: float = TUNED_SEVERITY_THRESHOLD
    required_hits: int = REQUIRED_HITS

    def __post_init__(self):
        if self.interval_seconds < 1 or self.required_hits < 1:
            raise ValueError("interval_seconds and required_hits must be at least 1")


def grade_events(streaks: DataFrame, settings: DetectorSettings) -> DataFrame:
    """Add ``is_anomaly`` and ``severity`` to rows with ``hit`` and ``consecutive``, and round the score."""
    score = F.col("anomaly_score")
    is_confirmed = F.col("consecutive") >= settings.required_hits
    level = F.when(F.col("hit") & ~is_confirmed, "pending").otherwise(
        severity(score, settings.severity_threshold)
    )
    return streaks.withColumns(
        {
            "is_anomaly": is_confirmed,
            "severity": level,
            "anomaly_score": F.round(score, 4),
        }
    )


def confirm_hits(scored: DataFrame, settings: DetectorSettings) -> DataFrame:
    """Convert (tick, pod, anomaly_score, hit) rows to events, each with the ``first_hit`` of its streak.

    Only a miss ends a streak; ticks without a row for the pod leave its count unchanged.
    """
    streaks = with_streaks(scored, ["pod"], "tick", "hit").withColumn(
        "consecutive", F.when(F.col("hit"), F.col("streak_position")).otherwise(0)
    )
    return grade_events(streaks, settings).select(
        *EVENT_COLUMNS, F.col("streak_start").alias("first_hit")
    )


def format_log_lines(events: DataFrame) -> DataFrame:
    """Format each tick's log lines, highest score first. One global sort numbers them, regardless of tick size."""
    sort_order = ["tick", F.col("anomaly_score").desc(), "pod"]
    ranked = add_row_numbers(
        events.select("tick", "pod", "anomaly_score", "severity"), sort_order, "place"
    )
    ticks = ranked.groupBy("tick").agg(
        F.min("place").alias("first_place"), F.count("*").alias("pods_evaluated")
    )
    tag = F.coalesce(
        *[
            F.when(F.col("severity") == level, text.ljust(_TAG_WIDTH))
            for level, text in _SEVERITY_TAGS.items()
        ]
    )
    line = F.concat(
        tag,
        F.lit(" pod="),
        F.rpad(
            extract_workload(),
            F.greatest(F.length(extract_workload()), F.lit(_NAME_WIDTH)),
            " ",
        ),
        F.lit(" score="),
        F.col("anomaly_score").cast("decimal(5,4)").cast("string"),
        F.lit(" time="),
        "clock",
    )
    return ranked.join(
        broadcast_if_small(ticks.withColumn("clock", format_utc("tick", "HH:mm:ss"))),
        "tick",
    ).select(
        "tick",
        "pod",
        (F.col("place") - F.col("first_place") + 1).alias("line_no"),
        "pods_evaluated",
        line.alias("line"),
    )


def summarize_confirmed(events: DataFrame) -> DataFrame:
    """Return one row per tick with a confirmed anomaly, listing the confirmed pods and their scores."""
    confirmed = F.collect_list(
        F.when(F.col("is_anomaly"), F.struct("pod", "anomaly_score"))
    )
    return (
        events.groupBy("tick")
        .agg(
            F.count("*").alias("pods_evaluated"),
            F.count_if(F.col("severity") == "pending").alias("n_pending"),
            F.count_if("is_anomaly").alias("n_confirmed"),
            F.sort_array(confirmed).alias("confirmed"),
        )
        .filter(F.col("n_confirmed") > 0)
        .withColumns(
            {"pods": F.col("confirmed.pod"), "scores": F.col("confirmed.anomaly_score")}
        )
        .drop("confirmed")
    )


def build_on_call_log(
    events: DataFrame, origin: int, time_range: tuple[int, int], interval_seconds: int
) -> DataFrame:
    """Build each tick's log in ``time_range``: a header, ``format_log_lines`` output and any warning, or a skip message.

    Times are epoch microseconds, and ``iteration`` counts the ticks from ``origin``.
    """
    step_micros = interval_seconds * MICROS
    iteration = F.expr(f"(unix_micros(tick) - {origin}) div {step_micros} + 1")
    scores = F.transform(
        F.sort_array(
            F.collect_list(
                F.when(F.col("is_anomaly"), F.struct("pod", "anomaly_score"))
            )
        ),
        lambda event: F.regexp_replace(
            event["anomaly_score"].cast("decimal(5,4)").cast("string"), r"\.?0+$", ""
        ),
    )
    summaries = events.groupBy("tick").agg(
        F.count("*").alias("n_pods"), scores.alias("scores")
    )

    def build_line(line_no: Column, kind: str, text: Column) -> Column:
        return F.struct(
            line_no.cast("bigint").alias("line_no"),
            F.lit(kind).alias("kind"),
            text.alias("line"),
        )

    header = F.format_string(
        "[%s] Iteration %d — %d pods evaluated",
        format_utc("tick", "HH:mm:ss"),
        iteration,
        "n_pods",
    )
    warning = F.format_string(
        "CONFIRMED ANOMALIES: %d pods | scores: [%s]",
        F.size("scores"),
        F.array_join("scores", ", "),
    )
    status_entries = F.array(
        F.when(
            F.isnull("n_pods"),
            build_line(
                F.lit(1), "skipped", F.lit("No data available for inference, skipping")
            ),
        ),
        F.when(F.isnotnull("n_pods"), build_line(F.lit(1), "header", header)),
        F.when(
            F.size("scores") > 0, build_line(F.col("n_pods") + 2, "warning", warning)
        ),
    )
    ticks = events.sparkSession.range(
        time_range[0], time_range[1] + 1, step_micros
    ).select(F.timestamp_micros("id").alias("tick"))
    status_lines = ticks.join(summaries, "tick", "left").select(
        "tick", F.inline(F.array_compact(status_entries))
    )
    event_lines = format_log_lines(events).withColumns(
        {"line_no": F.col("line_no") + 1, "kind": F.lit("event")}
    )
    lines = status_lines.unionByName(event_lines, allowMissingColumns=True)
    return lines.select(
        "tick", iteration.alias("iteration"), "line_no", "kind", "pod", "line"
    )


def with_first_hits(events: DataFrame) -> DataFrame:
    """Add each streak's start time to stored events as ``first_hit``."""
    streaks = with_streaks(events.select(*EVENT_COLUMNS), ["pod"], "tick", "hit")
    return streaks.select(*EVENT_COLUMNS, F.col("streak_start").alias("first_hit"))


def find_episodes(events: DataFrame) -> DataFrame:
    """Return one row per confirmed streak, with its timestamps, peak score and the time a miss cleared it."""
    hit, tick = F.col("hit"), F.col("tick")
    return (
        events.filter(hit | (F.col("first_hit") < tick))
        .groupBy("pod", "first_hit")
        .agg(
            F.min(F.when(F.col("is_anomaly"), tick)).alias("confirmed_at"),
            F.max(F.when(hit, tick)).alias("last_hit"),
            F.max(F.when(~hit, tick)).alias("cleared_at"),
            F.count_if(hit).alias("n_hits"),
            F.max(F.when(hit, F.col("anomaly_score"))).alias("peak_score"),
        )
        .filter(F.isnotnull("confirmed_at"))
        .withColumn(
            "seconds_to_confirm",
            seconds_between("first_hit", "confirmed_at").cast("bigint"),
        )
    )


def tune_confirmation(events: DataFrame, max_required_hits: int) -> DataFrame:
    """Compute the alerts raised, alerts suppressed and mean confirmation delay for each ``required_hits`` value.

    A streak reaches k hits at most once, so the alert count is the number of rows with ``consecutive`` = k.
    """
    consecutive = F.col("consecutive")
    candidates = range(1, max_required_hits + 1)
    delay = seconds_between("first_hit", "tick")
    per_pod = (
        events.filter("hit")
        .groupBy(
            "pod",
            F.least(consecutive, F.lit(max_required_hits + 1)).alias("consecutive"),
        )
        .agg(F.count("*").alias("n_rows"), F.sum(delay).alias("delay"))
    )

    def count_rows(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("n_rows"))))

    def summarize_candidate(required_hits: int) -> Column:
        is_confirming_hit = consecutive == required_hits
        return F.struct(
            F.lit(required_hits).alias("required_hits"),
            count_rows(is_confirming_hit).alias("n_alerts"),
            (count_rows(consecutive == 1) - count_rows(is_confirming_hit)).alias(
                "n_suppressed"
            ),
            F.count_if(is_confirming_hit).alias("n_pods"),
            count_rows(consecutive >= required_hits).alias("n_confirmed_rows"),
            F.try_divide(
                F.sum(F.when(is_confirming_hit, F.col("delay"))),
                count_rows(is_confirming_hit),
            ).alias("mean_seconds_to_confirm"),
        )

    return per_pod.agg(
        F.array(*map(summarize_candidate, candidates)).alias("choices")
    ).select(F.inline_outer("choices"))


def compute_hourly_drift(features: DataFrame, scaler: Sequence[Row]) -> DataFrame:
    """Compute the fractions of finite values that are low and high outliers, per hour and model feature.

    Outliers lie more than two interquartile ranges from the scaler's center. A feature has ``drifted`` when
    over a quarter of its values are outliers, which is more than a few anomalous pods would cause.
    """
    scaled_features = [
        F.struct(
            F.lit(name).alias("feature"),
            ((F.col(name) - center) / scale).alias("scaled"),
        )
        for name, center, scale in scaler
    ]
    n_rows = F.count("*")
    scaled_value = F.col("scaled")
    return (
        features.select(
            floor_time("tick", HOUR).alias("hour_start"),
            F.inline(F.array(*scaled_features)),
        )
        .filter(is_finite(scaled_value))
        .groupBy("hour_start", "feature")
        .agg(
            n_rows.alias("n_rows"),
            (F.count_if(scaled_value < -_OUTLIER_IQR_FACTOR) / n_rows).alias(
                "share_below"
            ),
            (F.count_if(scaled_value > _OUTLIER_IQR_FACTOR) / n_rows).alias(
                "share_above"
            ),
            (
                F.count_if(F.abs(scaled_value) > _OUTLIER_IQR_FACTOR)
                > n_rows * _DRIFT_FRACTION_THRESHOLD
            ).alias("drifted"),
        )
    )
