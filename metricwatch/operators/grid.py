"""Resampling of irregular samples to regular ticks with a five-minute lookback.

Batch data is grouped into *chunks*: the distinct samples of one series in one hour, about 240. This
needs a single shuffle, deduplicates map-side and partitions long series by time. Each tick then
looks up its samples in the chunk by index. Streams must finalize ticks one at a time, so they use
``explode_to_ticks`` instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricwatch.functions import sql
from metricwatch.functions.numbers import is_finite
from metricwatch.functions.times import HOUR, MICROS, grid_between
from metricwatch.operators.history import SLICE, explode_to_slices
from metricwatch.vocabulary import LOOKBACK_SECONDS, STEP_SECONDS

LOOKBACK_MICROS = LOOKBACK_SECONDS * MICROS


def is_valid_sample() -> Column:
    """Return whether a sample is finite or null. Null is the staleness marker of a stopped series."""
    return F.col("value").isNull() | is_finite("value")


def build_hourly_chunks(
    df: DataFrame,
    series_keys: Sequence[str],
    columns: Sequence[str],
    lookback_seconds: int = 0,
) -> DataFrame:
    """Collect the distinct rows of each series and hour (``SLICE``) into a time-ordered ``chunk`` array.

    Each element holds its timestamp ``at`` in epoch microseconds and the given columns. The chunk
    starts ``lookback_seconds`` before its hour.
    """
    chunk = F.sort_array(
        F.collect_set(F.struct(F.unix_micros("ts").alias("at"), *columns))
    )
    return (
        explode_to_slices(df, "ts", lookback_seconds)
        .groupBy(*series_keys, SLICE)
        .agg(chunk.alias("chunk"))
    )


def build_chunks_with_ticks(
    df: DataFrame, series_keys: Sequence[str], columns: Sequence[str], step_seconds: int
) -> DataFrame:
    """Build hourly chunks with the hour's ``ticks`` (epoch microseconds) and all rows in their lookback windows."""
    ticks = grid_between(F.col(SLICE), F.col(SLICE) + (HOUR * MICROS - 1), step_seconds)
    return build_hourly_chunks(df, series_keys, columns, LOOKBACK_SECONDS).withColumn(
        "ticks", ticks
    )


def explode_tick_windows(chunks: DataFrame, step_seconds: int) -> DataFrame:
    """Explode chunks to one row per tick with a non-empty lookback window, ``chunk[oldest]`` to ``chunk[newest]``.

    ``tick`` is in epoch microseconds and ``tick_no`` is its index in ``ticks``. Window bounds are
    computed in one pass per chunk, and the chunk itself is passed through without being copied.
    """
    step_micros = step_seconds * MICROS

    def cumulative_counts_expr(min_age_micros: int) -> str:
        """Build SQL that counts, for each tick, the rows at least ``min_age_micros`` old at that tick."""
        first_tick_no = f"int(least(greatest((row.at + {min_age_micros + step_micros - 1} - _first) div {step_micros}, 0), _n_ticks))"
        starts = f"concat(array(0), transform(chunk, row -> {first_tick_no}), array(_n_ticks))"
        counts = "flatten(transform(sequence(0, size(chunk)), n -> array_repeat(n, starts[n + 1] - starts[n])))"
        return f"coalesce({sql.let('starts', starts, counts)}, array())"

    return (
        chunks.selectExpr("*", "ticks[0] AS _first", "size(ticks) AS _n_ticks")
        .selectExpr(
            "*",
            f"{cumulative_counts_expr(0)} AS _appeared",
            f"{cumulative_counts_expr(LOOKBACK_MICROS + 1)} AS _expired",
        )
        .selectExpr("*", "posexplode_outer(ticks) AS (tick_no, tick)")
        .selectExpr(
            "*", "_expired[tick_no] AS oldest", "_appeared[tick_no] - 1 AS newest"
        )
        .selectExpr(*chunks.columns, "tick_no", "tick", "oldest", "newest")
        .filter(f"get(chunk, newest).at >= tick - {LOOKBACK_MICROS}")
    )


def resample_to_grid(
    samples: DataFrame, series_keys: Sequence[str], step_seconds: int = STEP_SECONDS
) -> DataFrame:
    """Return each series' latest sample from the preceding five minutes at every multiple of ``step_seconds``.

    The result has the series keys, ``ts``, ``sample_ts`` and ``value``. Values are never interpolated,
    and a null sample marks the series as stale until its next sample.
    """
    chunks = build_chunks_with_ticks(
        samples.filter(is_valid_sample()), series_keys, ["value"], step_seconds
    )
    windows = explode_tick_windows(chunks, step_seconds)
    return windows.selectExpr(
        *series_keys,
        "timestamp_micros(tick) AS ts",
        "timestamp_micros(get(chunk, newest).at) AS sample_ts",
        "get(chunk, newest).value AS value",
    ).filter("value IS NOT NULL")


def derive_event_time(
    df: DataFrame, event_time: Column, name: str, source_col: str
) -> Column:
    """Alias ``event_time`` so it inherits the watermark of ``source_col``. It must never precede that column.

    Spark flags a stream's event time in column metadata. Grouping by a flagged column finalizes
    each group once the watermark passes its time. On a batch DataFrame this is a plain alias.
    """
    return event_time.alias(name, metadata=df.schema[source_col].metadata)


def explode_to_ticks(
    df: DataFrame,
    interval_seconds: int,
    known_from: str | None = None,
    lookback_seconds: int = LOOKBACK_SECONDS,
) -> DataFrame:
    """Explode each row to every ``tick`` whose lookback window (five minutes by default) contains its ``ts``.

    If ``known_from`` is given, ticks before that column's timestamp exclude the row, as in a live
    system, and ``tick`` replaces that column as the event time.
    """
    visible_from = F.greatest("ts", known_from) if known_from else F.col("ts")
    ticks = grid_between(
        F.unix_micros(visible_from),
        F.unix_micros("ts") + lookback_seconds * MICROS,
        interval_seconds,
    )
    tick = derive_event_time(
        df, F.timestamp_micros("_tick"), "tick", known_from or "ts"
    )
    passthrough_columns = [name for name in df.columns if name != known_from]
    return df.withColumn("_tick", F.explode(ticks)).select(tick, *passthrough_columns)
