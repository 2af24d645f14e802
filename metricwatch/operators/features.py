"""Feature engineering on per-pod metric points: pivot, forward fill, restart deltas and rolling statistics.

Windows are row-based rather than time-based, and each key is processed independently.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricwatch.functions import sql
from metricwatch.functions.times import HOUR
from metricwatch.operators.history import SLICE, with_lookback_columns, with_slice
from metricwatch.sources.storage import broadcast_if_small, materialize_summary
from metricwatch.vocabulary import (
    BASE_COLUMNS,
    POD_METRICS,
    REQUIRED_METRICS,
    RESTARTS,
    ROLLING_COLUMNS,
    STEP_SECONDS,
)

FORWARD_FILL_LIMIT = 2
ROLLING_ROWS = 5

# Aggregates that deduplicate points per metric and timestamp. The latest value wins even if it is null or NaN.
LATEST_VALUE_AGG = "max_by(nanvl(value, NULL), received_at)"
MAX_VALUE_AGG = "max(value)"

_MISSING_COUNT_COLUMNS = (
    "missing_cpu",
    "missing_memory",
    "missing_receive",
    "missing_transmit",
    "missing_ready",
)
# A series with more points per hour than this consists mostly of duplicates.
_HOURLY_SKEW_THRESHOLD = 2 * HOUR // STEP_SECONDS


def is_pod_metric() -> Column:
    """Return whether a point belongs to one of the six pod metrics."""
    return F.expr(f"metric IN {POD_METRICS}")


def pivot_metrics(points: DataFrame, keys: Sequence[str], agg_expr: str) -> DataFrame:
    """Pivot to one row per key and ``ts`` with a column per pod metric: a six-way outer join in one shuffle.

    ``agg_expr`` is the SQL aggregate that reduces a metric's duplicate points to one value.
    """
    columns = [
        F.expr(f"{agg_expr} FILTER (WHERE metric = '{metric}') AS {metric}")
        for metric in POD_METRICS
    ]
    return points.filter(is_pod_metric()).groupBy(*keys, "ts").agg(*columns)


def _forward_fill_expr(
    metric: str, window: str, rows_back: int = 0, index: str | None = None
) -> str:
    """Build SQL for a metric's value at lag ``rows_back``, falling back to the two rows before it.

    If ``index`` is given, the column is an array of metrics and the element at that index is used.
    """
    lags = range(rows_back, rows_back + FORWARD_FILL_LIMIT + 1)
    lag_exprs = [
        f"lag({metric}, {lag}) OVER ({window})" if lag else metric for lag in lags
    ]
    return f"coalesce({', '.join(f'get({expr}, {index})' if index else expr for expr in lag_exprs)})"


def forward_fill(
    pivoted: DataFrame, keys: Sequence[str], slice_seconds: int | None = HOUR
) -> DataFrame:
    """Forward-fill each metric by up to two rows, and add ``n_filled`` and ``restart_delta``.

    Filled values are not propagated further. ``restart_delta`` is the increase in the filled restart
    count since the previous row, or 0 if the count decreased or either value is still null.
    """

    def build_window_exprs(window: str) -> list[str]:
        fill_exprs = [
            f"{_forward_fill_expr(metric, window)} AS _{metric}"
            for metric in POD_METRICS
        ]
        return [
            *fill_exprs,
            f"{_forward_fill_expr(RESTARTS, window, rows_back=1)} AS _previous_restarts",
        ]

    return with_lookback_columns(
        pivoted, keys, FORWARD_FILL_LIMIT + 1, build_window_exprs, slice_seconds
    ).selectExpr(
        *keys,
        "ts",
        *[f"_{metric} AS {metric}" for metric in POD_METRICS],
        f"{' + '.join(f'int({metric} IS NULL AND _{metric} IS NOT NULL)' for metric in POD_METRICS)} AS n_filled",
        f"{sql.positive_delta(f'_{RESTARTS}', '_previous_restarts')} AS restart_delta",
    )


def is_complete() -> Column:
    """Return whether all metrics except the restart count are non-null. Infinite values count as present."""
    return F.expr(" AND ".join(f"{metric} IS NOT NULL" for metric in REQUIRED_METRICS))


def add_rolling_stats(
    df: DataFrame,
    keys: Sequence[str],
    window_rows: int = ROLLING_ROWS,
    base_columns: Sequence[str] = BASE_COLUMNS,
    slice_seconds: int | None = HOUR,
) -> DataFrame:
    """Add each base column's rolling mean and sample standard deviation, ignoring non-finite values."""

    def build_window_exprs(window: str) -> list[str]:
        frame = f"OVER ({window} ROWS {window_rows - 1} PRECEDING)"
        exprs = []
        for column in base_columns:
            exprs.append(f"avg({sql.finite(column)}) {frame} AS {column}_rolling_mean")
            exprs.append(
                f"coalesce(stddev_samp({sql.finite(column)}) {frame}, 0) AS {column}_rolling_std"
            )
        return exprs

    return with_lookback_columns(
        df, keys, window_rows - 1, build_window_exprs, slice_seconds
    )


def build_features(
    pivoted: DataFrame, keys: Sequence[str], window_rows: int = ROLLING_ROWS
) -> DataFrame:
    """Forward-fill pivoted metrics, drop incomplete rows and add rolling statistics over the remaining rows.

    Returns the keys, ``ts`` and the 18 feature columns.
    """
    complete_rows = forward_fill(pivoted, keys).filter(is_complete())
    return add_rolling_stats(
        complete_rows.select(*keys, "ts", *BASE_COLUMNS), keys, window_rows
    )


def _deduplicate_pod_points(points: DataFrame, pods: DataFrame) -> DataFrame:
    """Keep the latest received point per metric and ``ts`` for the given pods. Other pods pass through unchanged."""
    pods = broadcast_if_small(pods)
    latest = (
        points.join(pods, "pod", "semi")
        .groupBy("pod", "metric", "ts")
        .agg(
            F.expr(f"{LATEST_VALUE_AGG} AS value"),
            F.max("received_at").alias("received_at"),
        )
    )
    return points.join(pods, "pod", "anti").select(latest.columns).union(latest)


def _pivot_dynamic_metrics(points: DataFrame) -> DataFrame:
    """Pivot to one row per pod and ``ts``, with parallel arrays of names (``metrics``) and latest values (``delivered``).

    Each timestamp's points are shuffled as one array. Skewed pods are deduplicated first to keep that array small.
    """
    hourly_counts = with_slice(points).groupBy("pod", "metric", SLICE).count()
    pods = materialize_summary(
        hourly_counts.groupBy("pod").agg(
            F.collect_set("metric").alias("metrics"), F.max("count").alias("most")
        )
    )
    skewed_pods = pods.filter(F.col("most") > _HOURLY_SKEW_THRESHOLD).select("pod")
    point_struct = F.expr(
        "if(received_at IS NOT NULL, struct(received_at, metric, value), NULL)"
    )
    latest_value = (
        "get(newest_first, int(array_position(newest_first.metric, name)) - 1).value"
    )
    return (
        _deduplicate_pod_points(points, skewed_pods)
        .groupBy("pod", "ts")
        .agg(
            F.sort_array(F.collect_list(point_struct), asc=False).alias("newest_first")
        )
        .join(broadcast_if_small(pods), "pod")
        .selectExpr(
            "pod",
            "ts",
            "metrics",
            f"transform(metrics, name -> nanvl({latest_value}, NULL)) AS delivered",
        )
    )


def build_dynamic_features(
    points: DataFrame, window_rows: int = ROLLING_ROWS
) -> DataFrame:
    """Like ``build_features``, but for arbitrary metrics per pod. Return one row per pod, complete ``ts`` and feature.

    Metrics are held in an array rather than in columns, so the query plan doesn't depend on their names.
    Metrics whose names end in '_mean' or '_std' are already statistics and get no rolling values.
    """
    pivoted = _pivot_dynamic_metrics(points.filter("metric != 'restart_delta'"))
    is_restarts = f"metric = '{RESTARTS}'"

    def build_window_exprs(window: str) -> list[str]:
        filled, previous = (
            _forward_fill_expr("delivered", window, rows_back, "metric_no")
            for rows_back in (0, 1)
        )
        value = f"if({is_restarts}, {sql.positive_delta(filled, previous)}, {filled})"
        return [f"transform(metrics, (metric, metric_no) -> {value}) AS filled"]

    complete_rows = with_lookback_columns(
        pivoted, ["pod"], FORWARD_FILL_LIMIT + 1, build_window_exprs
    ).filter(F.forall("filled", F.isnotnull))
    # Rows are exploded only after the last shuffle, so fix the partition count to stop AQE from coalescing it.
    num_partitions = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    exploded = (
        with_slice(complete_rows)
        .repartition(num_partitions, "pod", SLICE)
        .selectExpr(
            "pod", SLICE, "ts", "inline(arrays_zip(metrics, filled)) AS (metric, value)"
        )
        .selectExpr(
            "pod",
            SLICE,
            "ts",
            f"if({is_restarts}, 'restart_delta', metric) AS feature",
            "value",
        )
    )
    is_statistic = "endswith(feature, '_mean') OR endswith(feature, '_std')"
    rolling_exprs = [
        f"if({is_statistic}, NULL, value_{name}) AS {name}"
        for name in ("rolling_mean", "rolling_std")
    ]
    rolling_stats = add_rolling_stats(
        exploded, ["pod", "feature"], window_rows, ["value"]
    )
    return rolling_stats.selectExpr("pod", "ts", "feature", "value", *rolling_exprs)


def remove_rounding_noise(features: DataFrame) -> DataFrame:
    """Set standard deviations below a millionth of the absolute mean to 0, as they are floating-point error."""
    return features.withColumns(
        {
            std_col: F.when(F.col(std_col) < F.abs(mean_col) * 1e-6, 0.0).otherwise(
                F.col(std_col)
            )
            for mean_col, std_col in ROLLING_COLUMNS.values()
        }
    )


def count_incomplete(filled: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the total, kept and dropped rows per key after filling, and the nulls in each required metric."""
    return filled.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        F.count_if(is_complete()).alias("n_kept"),
        F.count_if(~is_complete()).alias("n_dropped"),
        *[
            F.count_if(F.isnull(metric)).alias(name)
            for metric, name in zip(REQUIRED_METRICS, _MISSING_COUNT_COLUMNS)
        ],
    )


def get_latest_rows(
    features: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``ts`` and the given columns of the latest row per key. Rows must be unique by keys and ``ts``."""
    latest_values = [F.max_by(name, "ts").alias(name) for name in columns]
    return features.groupBy(*keys).agg(F.max("ts").alias("ts"), *latest_values)
