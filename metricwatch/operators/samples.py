"""Filter, deduplicate and reconcile raw scraped samples, and aggregate them into the six pod metrics."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from metricwatch import vocabulary as names
from metricwatch.functions import sql
from metricwatch.functions.labels import or_unknown, matches_metric
from metricwatch.functions.numbers import any_of
from metricwatch.functions.times import (
    HOUR,
    MICROS,
    ceil_micros,
    floor_micros,
    floor_time,
    seconds_between,
    utc_date,
)
from metricwatch.operators import sample_pieces, tick_sums
from metricwatch.operators.counters import compute_counter_rates
from metricwatch.operators.grid import (
    derive_event_time,
    resample_to_grid,
    is_valid_sample,
)
from metricwatch.sources.sinks import repartition_for_write

SERIES_KEYS = ("series_id", "metric", "pod")
SAMPLE_KEY = ("series_id", "ts")

# Map each pod metric to its scraped source metric.
_COUNTER_SOURCES = {
    "cpu_usage_rate": names.CPU_SECONDS,
    "network_receive_bytes_rate": names.RECEIVED_BYTES,
    "network_transmit_bytes_rate": names.TRANSMITTED_BYTES,
}
_GAUGE_SOURCES = {
    "memory_working_set_bytes": names.MEMORY_BYTES,
    "pod_ready": names.POD_READINESS,
    "pod_restarts_total": names.CONTAINER_RESTARTS,
}
# Theta sketches of 2**14 entries are exact below that cardinality and within 0.8 percent above it.
_SKETCH_BITS = 14
# Streaming state is keyed by series hash bucket, so a micro-batch makes at most this many Python calls.
_SERIES_BUCKETS = 512


def fill_missing_pod_names(samples: DataFrame) -> DataFrame:
    """Set ``pod`` to 'unknown' for samples with a missing pod label."""
    return samples.withColumn("pod", or_unknown("pod"))


def select_samples(
    samples: DataFrame, namespace: str | None, *metrics: str
) -> DataFrame:
    """Select the samples of the given metrics that are safe to sum, filling in missing pod names."""
    return fill_missing_pod_names(
        samples.where(any_of(matches_metric(metric, namespace) for metric in metrics))
    )


def _metric_index(sources: Mapping[str, str]) -> Column:
    """Return the index of the pod metric that a sample contributes to, for use as a compact sort key."""
    return F.coalesce(
        *[
            F.when(F.col("metric") == source, names.POD_METRICS.index(metric))
            for metric, source in sources.items()
        ]
    )


def _select_with_metric_index(
    samples: DataFrame, namespace: str, sources: Mapping[str, str]
) -> DataFrame:
    return select_samples(samples, namespace, *sources.values()).withColumn(
        "metric_no", _metric_index(sources)
    )


def _metric_sums() -> list[Column]:
    return [
        F.sum(F.when(F.col("metric_no") == metric_no, F.col("value"))).alias(metric)
        for metric_no, metric in enumerate(names.POD_METRICS)
    ]


def build_pod_metric_matrix(
    samples: DataFrame, namespace: str, step_seconds: int = names.STEP_SECONDS
) -> DataFrame:
    """Build one row per pod and grid time ``ts`` with the six pod metrics, null where no series has a value.

    Rates are computed per series before summing, so one container's counter reset doesn't affect another.
    Partial aggregation before the shuffle avoids skew when many series share a pod name.
    """
    series_keys = ("series_id", "metric_no", "pod")
    rates = compute_counter_rates(
        _select_with_metric_index(samples, namespace, _COUNTER_SOURCES),
        series_keys,
        step_seconds,
    )
    gauges = resample_to_grid(
        _select_with_metric_index(samples, namespace, _GAUGE_SOURCES),
        series_keys,
        step_seconds,
    )
    values = rates.withColumnRenamed("rate", "value").unionByName(
        gauges.drop("sample_ts")
    )
    return values.groupBy("pod", "ts").agg(*_metric_sums())


def is_pod_metric_source(namespace: str) -> Column:
    """Return whether a sample contributes to one of the six pod metrics in ``namespace``."""
    return any_of(
        matches_metric(source, namespace)
        for source in (_COUNTER_SOURCES | _GAUGE_SOURCES).values()
    )


def build_live_pod_metrics(samples: DataFrame, interval_seconds: int) -> DataFrame:
    """Compute the last five minutes of ``build_pod_metric_matrix`` per ``tick`` and pod, from samples received by that tick.

    Each window is returned in ``rows``, newest first. The input must satisfy ``is_pod_metric_source`` and be a batch
    or a stream with a watermark on ``received_at``. A sample contributes to about twenty ticks, but is shuffled and
    stored once, in its series' bucket, until the last of them closes. All buckets close a tick in the same micro-batch
    and emit one partial sum per pod and metric, which avoids skew when many series share a pod name.
    """
    interval_micros = interval_seconds * MICROS
    ts_micros = F.unix_micros("ts")
    is_counter = F.col("metric").isin(*_COUNTER_SOURCES.values())
    available_at = F.unix_micros(F.greatest("ts", "received_at"))
    expires_at = ts_micros + tick_sums.MAX_LOOKBACK_MICROS
    valid_samples = fill_missing_pod_names(
        samples.where(is_valid_sample() & (F.isnotnull("value") | ~is_counter))
    )
    buckets = (
        valid_samples.select(
            F.pmod(F.xxhash64("series_id"), F.lit(_SERIES_BUCKETS)).alias("bucket"),
            "pod",
            _metric_index(_COUNTER_SOURCES | _GAUGE_SOURCES).alias("metric_no"),
            is_counter.alias("is_counter"),
            # A single null would make pandas cast all IDs to doubles and lose precision.
            F.zeroifnull("series_id").alias("series_id"),
            F.isnotnull("series_id").alias("has_id"),
            ts_micros.alias("at"),
            "value",
            (ceil_micros(available_at, interval_seconds) / interval_micros)
            .cast("bigint")
            .alias("first"),
            (floor_micros(expires_at, interval_seconds) / interval_micros)
            .cast("bigint")
            .alias("last"),
            derive_event_time(
                samples, F.timestamp_micros(expires_at), "expires", "received_at"
            ),
        )
        .where(F.col("first") <= F.col("last"))
        .groupBy("bucket")
    )
    if samples.isStreaming:
        partial_sums = buckets.applyInPandasWithState(
            partial(tick_sums.emit_closed_ticks, interval=interval_micros),
            tick_sums.SUMS_SCHEMA,
            "samples binary",
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    else:
        partial_sums = buckets.applyInPandas(
            lambda key, bucket: tick_sums.compute_partial_sums(
                key, bucket, interval_micros
            ),
            tick_sums.SUMS_SCHEMA,
        )
    windows = partial_sums.groupBy("pod", "block").applyInArrow(
        lambda key, block: tick_sums.merge_partial_sums(key, block, interval_micros),
        tick_sums.WINDOWS_SCHEMA,
    )
    return windows.withColumn("tick", F.timestamp_micros("tick"))


def deduplicate_samples(samples: DataFrame) -> DataFrame:
    """Deduplicate samples per series and timestamp, add ``day`` and repartition for writing by day and metric.

    Samples are packed into chunks per series and hour, which are deduplicated before the shuffle and
    store their labels only once. This also clusters them in the output files, which halves the file size.
    Packing happens map-side during the read, since an aggregate would first sort and spill every row with its labels.
    """
    metadata_cols_sql = "metric, namespace, pod, container"
    # A series that loses a label starts a new chunk. xxhash64 skips nulls, so hash explicit null flags too.
    variant_sql = f"xxhash64({metadata_cols_sql}, map_entries(labels), isnull(namespace), isnull(pod), isnull(container))"
    encoded_df = samples.withColumn(
        "hour", floor_micros(F.unix_micros("ts"), HOUR)
    ).selectExpr(
        "series_id",
        "hour",
        f"{variant_sql} AS variant",
        "unix_micros(ts) - hour AS at",
        "unix_micros(received_at) - zeroifnull(unix_micros(ts)) AS delay",
        "value",
        f"struct({metadata_cols_sql}, labels) AS description",
    )
    schema_template = encoded_df.withColumns(
        {name: F.array(name) for name in sample_pieces.ARRAY_COLUMNS}
    )
    sorted_sql = f"sort_array(arrays_zip({', '.join(sample_pieces.ARRAY_COLUMNS)}))"
    dedup_sql = sql.let(
        "sorted",
        sorted_sql,
        "filter(sorted, (sample, i) -> NOT sample <=> get(sorted, i - 1))",
    )
    chunks = (
        encoded_df.mapInArrow(
            sample_pieces.pack_samples, schema_template.schema.toNullable()
        )
        .groupBy(*sample_pieces.CHUNK_KEYS)
        .agg(
            F.first("description").alias("description"),
            *[
                F.flatten(F.collect_list(name)).alias(name)
                for name in sample_pieces.ARRAY_COLUMNS
            ],
        )
        .select("series_id", "hour", "description.*", *sample_pieces.ARRAY_COLUMNS)
        .withColumn("day", utc_date(F.timestamp_micros("hour")))
    )
    return (
        repartition_for_write(chunks, "day", "metric")
        .withColumn("chunk", F.expr(dedup_sql))
        .drop(*sample_pieces.ARRAY_COLUMNS)
        .select("*", F.inline_outer("chunk"))
        .withColumn("ts", F.expr("timestamp_micros(hour + at)"))
        .withColumn(
            "received_at", F.expr("timestamp_micros(zeroifnull(hour + at) + delay)")
        )
        .select(*samples.columns, "day")
    )


def reconcile_ingest_counts(
    delivered_df: DataFrame, stored_df: DataFrame, rejected_df: DataFrame
) -> DataFrame:
    """Reconcile delivered row counts against stored, rejected and duplicate counts per day and metric."""
    # An empty metric name is read back from a partition directory as null.
    group_cols = utc_date("ts").alias("day"), F.coalesce("metric", F.lit("")).alias(
        "metric"
    )
    stored_series = stored_df.groupBy(*group_cols, "series_id").agg(
        F.count("*").alias("n_stored"),
        F.lit(1).alias("n_series"),
        F.count_if(seconds_between("ts", "received_at") > names.LOOKBACK_SECONDS).alias(
            "n_late"
        ),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    counts = stored_series
    for df, name in ((delivered_df, "n_delivered"), (rejected_df, "n_rejected")):
        counts = counts.unionByName(
            df.groupBy(*group_cols).agg(F.count("*").alias(name)),
            allowMissingColumns=True,
        )
    n_delivered, n_rejected, n_stored, n_series, n_late = (
        F.zeroifnull(F.sum(name)).alias(name)
        for name in ("n_delivered", "n_rejected", "n_stored", "n_series", "n_late")
    )
    return counts.groupBy("day", "metric").agg(
        n_delivered,
        (n_delivered - n_rejected - n_stored).alias("n_repeats"),
        n_rejected,
        n_stored,
        n_series,
        n_late,
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )


def compute_hourly_coverage(samples: DataFrame) -> DataFrame:
    """Compute the row count and approximate distinct series and pod counts per metric and hour.

    A theta sketch keeps the smallest hashes, so duplicates and row order do not affect its estimate.
    """

    def estimate_distinct_count(column: Column) -> Column:
        return F.theta_sketch_estimate(F.theta_sketch_agg(column, _SKETCH_BITS))

    return samples.groupBy("metric", floor_time("ts", HOUR).alias("hour_start")).agg(
        F.count("*").alias("n_rows"),
        estimate_distinct_count(F.col("series_id")).alias("n_series"),
        estimate_distinct_count(F.nullif("pod", F.lit(""))).alias("n_pods"),
    )
