"""Detector input: each pod's latest feature row at every tick, computed from only the last five minutes.

Structured Streaming doesn't support row-based window functions, so each tick collects its pod's five minutes
of pivoted rows (21 at the default step) into an array, newest first, and fills, filters and averages within it.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricwatch.functions.times import HOUR, ceil_time, floor_time, add_seconds
from metricwatch.operators import tick_features
from metricwatch.operators.features import pivot_metrics
from metricwatch.operators.grid import (
    explode_to_ticks,
    build_chunks_with_ticks,
    derive_event_time,
    explode_tick_windows,
)
from metricwatch.vocabulary import DETECTION_SECONDS, LOOKBACK_SECONDS, POD_METRICS

# The most recently received value. A received null becomes NaN, so that null means nothing was received.
_LATEST_VALUE_OR_NAN_AGG = "max_by(coalesce(value, double('NaN')), received_at)"
# Hash-bucket pods to cap the number of Python calls while keeping each call to a small fraction of a task's rows.
_BUCKETS_PER_TASK = 32


def features_at_ticks(windows: DataFrame, redelivered: bool = False) -> DataFrame:
    """Compute the features of the latest complete row, if any, in each (tick, pod, rows) window.

    Each row holds its timestamp ``at`` in epoch microseconds and the six metrics. With ``redelivered``,
    timestamps may be duplicated: the first non-null value per metric is used, and NaN marks it as missing.
    """
    udf_input = windows.selectExpr("unix_micros(tick) AS tick", "pod", "rows")
    features = udf_input.mapInArrow(
        partial(tick_features.compute_latest_features, redelivered=redelivered),
        tick_features.TICK_FEATURES_SCHEMA,
    )
    return features.withColumns(
        {name: F.timestamp_micros(name) for name in ("tick", "ts")}
    )


def build_historical_features(
    pivoted_metrics: DataFrame, interval_seconds: int = DETECTION_SECONDS
) -> DataFrame:
    """Build tick features from historical data with one row of the six metrics per pod and ``ts``."""
    chunks = build_chunks_with_ticks(
        pivoted_metrics, ["pod"], POD_METRICS, interval_seconds
    )
    windows = explode_tick_windows(chunks, interval_seconds).selectExpr(
        "timestamp_micros(tick) AS tick",
        "pod",
        "reverse(slice(chunk, oldest + 1, newest - oldest + 1)) AS rows",
    )
    return features_at_ticks(windows)


def _with_unused_spans(deliveries: DataFrame) -> DataFrame:
    """Apply ``mark_unused_spans``. Streaming input must contain only closed arrival ticks, which can't gain rows later.

    Each pod-hour ends up in one partition, so its windows are aggregated map-side and shuffled as one row each.
    """
    n_buckets = _BUCKETS_PER_TASK * int(
        deliveries.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    ts = F.timestamp_micros("at")
    return (
        deliveries.selectExpr(
            "pod",
            "unix_micros(ts) AS at",
            "unix_micros(arrived) AS arrival",
            *POD_METRICS
        )
        .groupBy(F.pmod(F.xxhash64("pod"), F.lit(n_buckets)), floor_time(ts, HOUR))
        .applyInArrow(tick_features.mark_unused_spans, tick_features.MARKED_SCHEMA)
        .select(
            "*",
            ts.alias("ts"),
            derive_event_time(
                deliveries, F.timestamp_micros("arrival"), "arrived", "arrived"
            ),
        )
    )


def build_live_features(
    points: DataFrame, interval_seconds: int = DETECTION_SECONDS
) -> DataFrame:
    """Build tick features from the points received as of each tick; late data never changes an earlier tick.

    Accepts a batch DataFrame or a stream with a watermark on ``received_at``. Points are first pivoted
    per arrival tick, which deduplicates them, and the resulting rows are exploded only to the ticks that
    may use them. The watermark evicts the state of both aggregations as their ticks close.
    """
    arrival_tick = derive_event_time(
        points, ceil_time("received_at", interval_seconds), "arrived", "received_at"
    )
    on_time_points = points.filter(
        F.col("received_at") <= add_seconds("ts", LOOKBACK_SECONDS)
    )
    deliveries = pivot_metrics(
        on_time_points.select("*", arrival_tick),
        ["pod", "arrived"],
        _LATEST_VALUE_OR_NAN_AGG,
    )
    windows = (
        explode_to_ticks(
            _with_unused_spans(deliveries), interval_seconds, known_from="arrived"
        )
        .filter("unix_micros(tick) NOT BETWEEN unused_from AND unused_until")
        .groupBy("tick", "pod")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("at", "arrival", *POD_METRICS)), asc=False
            ).alias("rows")
        )
    )
    return features_at_ticks(windows, redelivered=True)
