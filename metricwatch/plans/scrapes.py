"""Jobs that process raw scrapes directly, without a metrics server."""

from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.functions.times import DAY, MICROS, MINUTE, to_epoch_micros, utc_date
from metricwatch.operators import samples as scrapes
from metricwatch.operators.counters import (
    compute_counter_rates,
    compute_hourly_increases,
)
from metricwatch.operators.features import build_features, remove_rounding_noise
from metricwatch.operators.grid import resample_to_grid, is_valid_sample
from metricwatch.session import run_concurrently, temporary_settings
from metricwatch.sources.sinks import append_new, replace_partitions
from metricwatch.sources.storage import materialize, resolve_output_dir
from metricwatch.sources.tables import (
    ALL_TIME,
    Period,
    read_validated_table,
    read_table,
    get_table_time_range,
    table_path,
    filter_time_range,
)
from metricwatch.vocabulary import (
    CPU_SECONDS,
    LOOKBACK_SECONDS,
    MEMORY_BYTES,
    NAMESPACE,
    POD_METRICS,
    STEP_SECONDS,
)

__all__ = [
    "ingest_samples",
    "select_recent_samples",
    "resample_grid",
    "counter_rate",
    "counter_increase",
    "pod_metrics",
    "backfill_features",
    "approx_series_counts",
]

_INGEST_SETTINGS = {
    # With a single writer, each task would sort and spill its exploded samples just to write a few partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "32",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def _read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_samples")


def _read_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    return scrapes.fill_missing_pod_names(
        _read_samples(spark, data_dir).filter(F.col("metric").endswith("_total"))
    )


def ingest_samples(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Append valid, deduplicated samples, partitioned by day and metric, and return reconciliation counts.

    NaN and infinite samples are written to ``rejected_samples``. Ingestion is idempotent.
    """
    output = resolve_output_dir(spark, output)
    raw_df = read_validated_table(spark, data_dir, "metric_samples")

    def append_samples(
        df: DataFrame, table_name: str, *partition_columns: str
    ) -> DataFrame:
        return append_new(
            scrapes.deduplicate_samples(df),
            table_path(output, table_name),
            scrapes.SAMPLE_KEY,
            *partition_columns,
        )

    with temporary_settings(spark, _INGEST_SETTINGS, {}):
        stored_df, rejected_df = run_concurrently(
            spark,
            partial(
                append_samples,
                raw_df.filter(is_valid_sample()),
                "metric_samples",
                "day",
                "metric",
            ),
            partial(
                append_samples,
                raw_df.filter(~is_valid_sample()),
                "rejected_samples",
                "day",
            ),
        )
    return scrapes.reconcile_ingest_counts(raw_df, stored_df, rejected_df)


def select_recent_samples(
    spark: SparkSession,
    data_dir: str,
    *,
    namespace: str = NAMESPACE,
    window_minutes: int = 30,
) -> DataFrame:
    """Select a namespace's container CPU and memory samples from the last ``window_minutes``, bounds inclusive."""
    _, max_ts_micros = get_table_time_range(spark, data_dir, "metric_samples") or (0, 0)
    recent_df = filter_time_range(
        _read_samples(spark, data_dir),
        max_ts_micros - window_minutes * MINUTE * MICROS,
        None,
    )
    selected_df = scrapes.select_samples(
        recent_df, namespace, CPU_SECONDS, MEMORY_BYTES
    )
    return selected_df.select(
        "series_id", "ts", "metric", "pod", "container", "value"
    ).distinct()


def resample_grid(
    spark: SparkSession, data_dir: str, *, step_seconds: int = STEP_SECONDS
) -> DataFrame:
    """Resample each irregularly scraped series to a regular time grid with a five-minute lookback."""
    return resample_to_grid(
        scrapes.fill_missing_pod_names(_read_samples(spark, data_dir)),
        scrapes.SERIES_KEYS,
        step_seconds,
    )


def counter_rate(
    spark: SparkSession, data_dir: str, *, step_seconds: int = STEP_SECONDS
) -> DataFrame:
    """Compute each counter's per-second rate over five minutes, with reset correction and extrapolation."""
    return compute_counter_rates(
        _read_counters(spark, data_dir), scrapes.SERIES_KEYS, step_seconds
    )


def counter_increase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each counter's hourly increase and reset count, without extrapolation."""
    return compute_hourly_increases(
        _read_counters(spark, data_dir), scrapes.SERIES_KEYS
    )


def pod_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    namespace: str = NAMESPACE,
    step_seconds: int = STEP_SECONDS,
    period: Period = ALL_TIME,
) -> DataFrame:
    """Compute the six pod metrics from raw scrapes, returning one row per pod, step and metric."""
    samples = period.select(
        _read_samples(spark, data_dir), lookback_seconds=LOOKBACK_SECONDS
    )
    matrix = period.select(
        scrapes.build_pod_metric_matrix(samples, namespace, step_seconds)
    )
    return matrix.unpivot(["pod", "ts"], list(POD_METRICS), "metric", "value").filter(
        F.isnotnull("value")
    )


def _day_start_micros(day: date) -> int:
    return to_epoch_micros(datetime(day.year, day.month, day.day, tzinfo=UTC))


def backfill_features(
    spark: SparkSession,
    data_dir: str,
    *,
    namespace: str = NAMESPACE,
    first_day: date | None = None,
    last_day: date | None = None,
    output: str | None = None,
) -> DataFrame:
    """Backfill the feature table from raw scrapes, overwriting the affected UTC day partitions.

    Feature windows are row-based rather than time-based, so scrapes before ``first_day`` are also read.
    This ensures that a partial backfill matches the same days of a full backfill.
    """
    samples = _read_samples(spark, data_dir)
    in_range = F.lit(True)
    if first_day:
        in_range &= F.col("day") >= first_day
    if last_day:
        in_range &= F.col("day") <= last_day
        samples = filter_time_range(
            samples, None, _day_start_micros(last_day) + DAY * MICROS - 1
        )
    matrix = materialize(scrapes.build_pod_metric_matrix(samples, namespace))
    features_df = remove_rounding_noise(build_features(matrix, ["pod"])).withColumn(
        "day", utc_date("ts")
    )
    path = table_path(resolve_output_dir(spark, output), "pod_features")
    stored_df = replace_partitions(features_df.filter(in_range), path, "day")
    return stored_df.filter(in_range).drop("day")


def approx_series_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct series and pod counts per metric and hour to monitor collection coverage and churn."""
    return scrapes.compute_hourly_coverage(_read_samples(spark, data_dir))
