"""Exploratory analysis of the labelled data before model training."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from metricwatch.functions.labels import extract_workload
from metricwatch.operators import profiles
from metricwatch.sources.sinks import overwrite_tables
from metricwatch.sources.storage import resolve_output_dir
from metricwatch.sources.tables import read_table

__all__ = [
    "explore_features",
    "label_stats",
    "anomaly_windows",
    "correlation_matrix",
    "prune_features",
    "usage_timeline",
    "earliest_rows",
    "approx_feature_quartiles",
]

log = logging.getLogger(__name__)


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_rows")


def explore_features(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the exploration report and return summary statistics for each feature by label.

    The report also includes the label distribution, per-pod usage series and the correlation matrix.
    """
    features_df = _rows(spark, data_dir)
    report = overwrite_tables(
        spark,
        resolve_output_dir(spark, output),
        feature_summary=partial(profiles.summarize_features, features_df, ["label"]),
        label_distribution=partial(profiles.count_labels, features_df),
        usage_series=partial(profiles.usage_series, features_df),
        correlations=partial(profiles.compute_correlation_matrix, features_df),
    )
    if totals := report["label_distribution"].first():
        log.info(
            "%d rows, %.1f%% of them labelled anomaly",
            totals.total_rows,
            100 * totals.anomaly_rate,
        )
    return report["feature_summary"]


def label_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, runs and pods by label and compute the anomaly rate."""
    return profiles.count_labels(_rows(spark, data_dir))


def anomaly_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time range of labelled anomalies, per run and overall."""
    return profiles.get_anomaly_windows(_rows(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise feature correlations over the rows where both values are finite."""
    return profiles.compute_correlation_matrix(_rows(spark, data_dir))


def prune_features(
    spark: SparkSession,
    data_dir: str,
    *,
    max_correlation: float = profiles.MAX_CORRELATION,
) -> DataFrame:
    """Flag features to drop because of zero variance or high correlation with another metric."""
    return profiles.classify_features_for_pruning(
        _rows(spark, data_dir), max_correlation
    )


def usage_timeline(
    spark: SparkSession,
    data_dir: str,
    *,
    offset_hours: int = profiles.DISPLAY_OFFSET_HOURS,
) -> DataFrame:
    """Return per-pod CPU and memory usage in display units and local time, numbered in plotting order."""
    return profiles.usage_series(_rows(spark, data_dir), offset_hours)


def earliest_rows(spark: SparkSession, data_dir: str, *, count: int = 5) -> DataFrame:
    """Return the earliest ``count`` rows as a preview of the dataset."""
    return profiles.get_earliest_rows(_rows(spark, data_dir).drop("run_id"), count)


def approx_feature_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feature by workload and label, computing approximate quartiles in a single pass."""
    return profiles.sketch_quartiles(
        _rows(spark, data_dir).withColumn("workload", extract_workload()),
        ["workload", "label"],
    )
