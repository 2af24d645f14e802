"""Service-level indicators from HTTP request counters and latency histograms."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricwatch.functions.labels import or_unknown, matches_metric
from metricwatch.functions.numbers import finite_or_null, parse_decimal
from metricwatch.operators.counters import compute_counter_rates
from metricwatch.operators.history import cumulative_window
from metricwatch.vocabulary import (
    HTTP_DURATION_BUCKETS,
    HTTP_REQUESTS,
    NAMESPACE,
    RULE_SECONDS,
)

SUCCESS_TARGET = 0.99
LATENCY_TARGET = 0.95
LATENCY_THRESHOLD_SECONDS = 0.5


def _compute_service_rates(
    samples: DataFrame, metric: str, namespace: str, label: str
) -> DataFrame:
    """Compute per-series rates at each rule evaluation tick, keeping ``service`` and the given ``label``."""
    metric_samples = samples.filter(matches_metric(metric, namespace)).withColumn(
        "service", or_unknown("service")
    )
    return compute_counter_rates(
        metric_samples, ("series_id", "service", label), RULE_SECONDS
    ).withColumnRenamed("ts", "tick")


def record_success(
    samples: DataFrame, namespace: str = NAMESPACE, target: float = SUCCESS_TARGET
) -> DataFrame:
    """Compute the fraction of non-5xx requests per service and tick; null when there is no traffic."""
    error_rate = F.when(F.col("code").startswith("5"), F.col("rate")).otherwise(0.0)
    return (
        _compute_service_rates(samples, HTTP_REQUESTS, namespace, "code")
        .groupBy("service", "tick")
        .agg(F.sum("rate").alias("request_rate"), F.sum(error_rate).alias("error_rate"))
        .withColumn("availability", 1 - F.try_divide("error_rate", "request_rate"))
        .withColumn("breached", F.round("availability", 9) < target)
    )


def record_latency(
    samples: DataFrame,
    namespace: str = NAMESPACE,
    threshold_seconds: float = LATENCY_THRESHOLD_SECONDS,
) -> DataFrame:
    """Compute p95 latency and the fraction of requests within the threshold per service and tick; null when idle.

    The percentile is interpolated within its bucket. Buckets are scraped independently and may be
    inconsistent, so a running maximum first makes their rates monotonic.
    """
    bound = F.col("bound")
    cumulative_share = F.col("share")
    rate = F.col("rate")
    histogram_window = Window.partitionBy("service", "tick")
    ordered_window = histogram_window.orderBy(bound)
    prev_bound = F.lag(bound, 1, 0.0).over(ordered_window)
    prev_share = F.lag(cumulative_share, 1, 0.0).over(ordered_window)
    interpolated = prev_bound + (bound - prev_bound) * F.try_divide(
        LATENCY_TARGET - prev_share, cumulative_share - prev_share
    )
    candidate_bound = F.when(F.round(cumulative_share, 9) >= LATENCY_TARGET, bound)
    max_finite_bound = F.max(finite_or_null(bound))
    percentile = F.when(F.min(candidate_bound) == math.inf, max_finite_bound).otherwise(
        F.min_by("interpolated", candidate_bound)
    )
    return (
        _compute_service_rates(samples, HTTP_DURATION_BUCKETS, namespace, "le")
        .withColumn(
            "bound",
            F.when(F.col("le") == "+Inf", math.inf).otherwise(
                finite_or_null(parse_decimal(F.col("le")))
            ),
        )
        .filter(bound > 0)
        .groupBy("service", "tick", bound)
        .agg(F.sum(rate).alias("rate"))
        .withColumns(
            {
                "rate": F.max(rate).over(cumulative_window(ordered_window)),
                "request_rate": F.max(rate).over(histogram_window),
            }
        )
        .withColumn("share", F.try_divide(rate, "request_rate"))
        .withColumn("interpolated", interpolated)
        .groupBy("service", "tick")
        .agg(
            F.max("request_rate").alias("request_rate"),
            percentile.alias("p95_seconds"),
            F.max_by(cumulative_share, F.when(bound <= threshold_seconds, bound)).alias(
                "share_fast"
            ),
            ((F.max(bound) == math.inf) & max_finite_bound.isNotNull()).alias(
                "is_whole"
            ),
        )
        .filter("is_whole")
        .drop("is_whole")
    )
