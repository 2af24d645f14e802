"""Rates and increases of monotonic counters, which reset when their process restarts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricwatch.functions.numbers import is_finite
from metricwatch.functions.times import MICROS
from metricwatch.operators.grid import (
    LOOKBACK_MICROS,
    explode_to_ticks,
    build_chunks_with_ticks,
    build_hourly_chunks,
    explode_tick_windows,
)
from metricwatch.operators.history import SLICE
from metricwatch.vocabulary import LOOKBACK_SECONDS, STEP_SECONDS

# A series with no sample within this many average intervals of a window boundary starts or ends inside the window.
EXTRAPOLATION_THRESHOLD_FACTOR = 1.1

# Chunk indices of the last sample before each counter reset. That sample's value is the reset correction.
_RESET_INDICES_SQL = "filter(sequence(0, size(chunk) - 1), i -> get(chunk, i + 1).value < chunk[i].value)"


def _reset_correction_sql(reset_indices_sql: str) -> str:
    return f"aggregate({reset_indices_sql}, 0D, (lost, i) -> lost + chunk[i].value)"


def _compute_window_rates(windows: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` and each five-minute window's per-second ``rate`` (null with fewer than two samples).

    A window ends at ``closes_at`` (epoch microseconds), spans ``chunk[oldest]`` to ``chunk[newest]``
    and has its reset correction in ``lost``. The increase is extrapolated to the window boundaries, but by
    only half a sample interval where the series starts or ends, and never back past the counter's zero point.
    """

    def build_extrapolation_sql(boundary_gap_col: str) -> str:
        return f"if({boundary_gap_col} >= {EXTRAPOLATION_THRESHOLD_FACTOR}D * gap, gap / 2, {boundary_gap_col})"

    time_to_zero_sql = (
        "if(increase > 0 AND opening >= 0, try_divide(span * opening, increase), NULL)"
    )
    duration_sql = f"span + least({build_extrapolation_sql('head')}, {time_to_zero_sql}) + {build_extrapolation_sql('tail')}"
    return (
        windows.selectExpr(
            "*",
            "chunk[oldest].value AS opening",
            "lost - chunk[oldest].value + chunk[newest].value AS increase",
            f"(chunk[newest].at - chunk[oldest].at) / {MICROS} AS span",
            f"(chunk[oldest].at - closes_at + {LOOKBACK_MICROS}) / {MICROS} AS head",
            f"(closes_at - chunk[newest].at) / {MICROS} AS tail",
        )
        .selectExpr("*", "try_divide(span, newest - oldest) AS gap")
        .selectExpr(
            *columns,
            f"try_divide(increase * ({duration_sql}), span) / {LOOKBACK_SECONDS} AS rate",
        )
    )


def _build_counter_windows(chunks: DataFrame, step_seconds: int) -> DataFrame:
    """Apply ``explode_tick_windows`` to the chunks and add each window's reset correction as ``lost``."""
    window_resets_sql = f"filter(resets, i -> chunk[i].at >= t - {LOOKBACK_MICROS} AND chunk[i + 1].at <= t)"
    chunks = chunks.selectExpr("*", f"{_RESET_INDICES_SQL} AS resets").selectExpr(
        "*",
        f"if(size(resets) > 0, transform(ticks, t -> {_reset_correction_sql(window_resets_sql)}), NULL) AS losses",
    )
    windows = explode_tick_windows(chunks, step_seconds)
    return windows.selectExpr(
        "*", "tick AS closes_at", "coalesce(losses[tick_no], 0) AS lost"
    )


def compute_counter_rates(
    samples: DataFrame, series_keys: Sequence[str], step_seconds: int = STEP_SECONDS
) -> DataFrame:
    """Compute each series' five-minute ``rate`` at each step-aligned ``ts`` whose window has at least two samples."""
    chunks = build_chunks_with_ticks(
        samples.filter(is_finite("value")), series_keys, ["value"], step_seconds
    )
    windows = _build_counter_windows(chunks, step_seconds).filter("newest > oldest")
    return _compute_window_rates(windows, *series_keys, "timestamp_micros(tick) AS ts")


def compute_live_counter_rates(
    samples: DataFrame, series_keys: Sequence[str], interval_seconds: int
) -> DataFrame:
    """Compute each series' ``rate`` per ``tick`` from the samples received by then (null with fewer than two).

    Supports streams with a watermark on ``received_at``. Each five-minute window's samples are
    deduplicated and sorted by event time, so a late sample is never mistaken for a counter reset.
    """
    finite_samples = samples.filter(is_finite("value")).select(
        *series_keys, "ts", "value", "received_at"
    )
    windows = (
        explode_to_ticks(finite_samples, interval_seconds, known_from="received_at")
        .groupBy(*series_keys, "tick")
        .agg(
            F.expr(
                "sort_array(collect_set(struct(unix_micros(ts) AS at, value))) AS chunk"
            )
        )
        .selectExpr(
            "*",
            "unix_micros(tick) AS closes_at",
            "0 AS oldest",
            "size(chunk) - 1 AS newest",
            f"{_reset_correction_sql(_RESET_INDICES_SQL)} AS lost",
        )
    )
    return _compute_window_rates(windows, *series_keys, "tick")


def compute_hourly_increases(
    samples: DataFrame, series_keys: Sequence[str]
) -> DataFrame:
    """Compute ``n_samples``, ``n_resets`` and ``increase`` per series and hour, without extrapolation.

    Each hour is aggregated independently, then the increase since the previous hour's last sample
    is added, so a series' hourly increases sum to its total increase.
    """
    first_value = F.col("opening")
    previous_value = F.col("previous")
    is_reset = (first_value < previous_value).eqNullSafe(True)
    boundary_increase = F.when(is_reset, first_value).otherwise(
        F.zeroifnull(first_value - previous_value)
    )
    return (
        build_hourly_chunks(samples.filter(is_finite("value")), series_keys, ["value"])
        .selectExpr(
            "*",
            f"{_RESET_INDICES_SQL} AS resets",
            "chunk[0].value AS opening",
            "element_at(chunk, -1).value AS closing",
        )
        .selectExpr(
            "*",
            "size(chunk) AS n_samples",
            "size(resets) AS n_resets",
            f"{_reset_correction_sql('resets')} AS lost",
        )
        .withColumn(
            "previous",
            F.lag("closing").over(Window.partitionBy(*series_keys).orderBy(SLICE)),
        )
        .select(
            *series_keys,
            F.timestamp_micros(SLICE).alias("hour_start"),
            F.col("n_samples").cast("bigint"),
            (F.col("n_resets") + is_reset.cast("bigint")).alias("n_resets"),
            (F.col("lost") - first_value + F.col("closing") + boundary_increase).alias(
                "increase"
            ),
        )
    )
