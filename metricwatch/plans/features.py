"""Feature engineering stages over the stored history of the live feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.functions.times import seconds_between
from metricwatch.operators import features
from metricwatch.sources.tables import read_table
from metricwatch.vocabulary import LOOKBACK_SECONDS, MODEL_FEATURES, RESTARTS

__all__ = [
    "wide_matrix",
    "fill_gaps",
    "restart_deltas",
    "incomplete_rows",
    "rolling_features",
    "any_metric_features",
    "latest_per_pod",
]

_POD_KEYS = ("pod",)


def _read_metric_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.pivot_metrics(
        read_table(spark, data_dir, "live_points"), _POD_KEYS, features.LATEST_VALUE_AGG
    )


def _read_filled_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.forward_fill(_read_metric_matrix(spark, data_dir), _POD_KEYS)


def wide_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the six pod metrics to one row per pod and timestamp, keeping each point's last received value."""
    if (
        read_table(spark, data_dir, "live_points")
        .filter(features.is_pod_metric())
        .isEmpty()
    ):
        raise ValueError("none of the six pod metrics has a point")
    return _read_metric_matrix(spark, data_dir)


def fill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each pod metric for up to two rows and count the filled values."""
    return _read_filled_matrix(spark, data_dir).drop("restart_delta")


def restart_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each pod's cumulative restart count to per-step deltas."""
    return _read_filled_matrix(spark, data_dir).select(
        "pod", "ts", RESTARTS, "restart_delta"
    )


def incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each pod's rows that remain incomplete after forward-filling, with null counts by metric."""
    return features.count_incomplete(_read_filled_matrix(spark, data_dir), _POD_KEYS)


def rolling_features(
    spark: SparkSession, data_dir: str, *, window_rows: int = features.ROLLING_ROWS
) -> DataFrame:
    """Add rolling means and standard deviations over each pod's full history to capture gradual drift."""
    return features.build_features(
        _read_metric_matrix(spark, data_dir), _POD_KEYS, window_rows
    )


def any_metric_features(
    spark: SparkSession, data_dir: str, *, window_rows: int = features.ROLLING_ROWS
) -> DataFrame:
    """Forward-fill and build rolling features for every metric in the feed, so new metrics need no code change."""
    return features.build_dynamic_features(
        read_table(spark, data_dir, "live_points"), window_rows
    )


def latest_per_pod(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pod's latest complete feature row and flag whether it is recent enough to score."""
    max_ts = read_table(spark, data_dir, "live_points").agg(F.max("ts")).scalar()
    return (
        features.get_latest_rows(
            rolling_features(spark, data_dir), _POD_KEYS, MODEL_FEATURES
        )
        .withColumn("age_seconds", seconds_between("ts", max_ts))
        .withColumn("in_lookback", F.col("age_seconds") <= LOOKBACK_SECONDS)
    )
