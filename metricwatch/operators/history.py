"""Skew-resistant window operators that avoid processing a key's entire history in one task.

A plain ``Window.partitionBy(pod)`` sends every row of a pod to one task. These operators partition
each key's history into time slices, process them in parallel and then correct the slice boundaries,
so the result exactly matches the plain window. Keys and timestamps must not be null.

* ``explode_to_slices``: looks back a fixed duration.
* ``with_lookback_columns``: looks back a fixed number of rows, regardless of their age.
* ``with_streaks``: looks back to the start of a streak, regardless of its length.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from metricwatch.functions.times import HOUR, MICROS, floor_micros
from metricwatch.sources.storage import broadcast_if_small, materialize

SLICE = "_slice"


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Return the window with a frame from its first row to the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def explode_to_slices(
    df: DataFrame, time_col: str, reach_seconds: int, slice_seconds: int = HOUR
) -> DataFrame:
    """Explode each row to its own slice and every later slice that starts within ``reach_seconds``.

    Adds ``SLICE``, the slice's start in epoch microseconds.
    """
    micros = F.unix_micros(time_col)
    first_slice = floor_micros(micros, slice_seconds)
    end_micros = micros + reach_seconds * MICROS
    slice_starts = F.sequence(first_slice, end_micros, F.lit(slice_seconds * MICROS))
    return df.withColumn(SLICE, F.explode(slice_starts))


def with_slice(df: DataFrame, slice_seconds: int = HOUR) -> DataFrame:
    """Add ``SLICE``, the start of the slice containing ``ts``, in epoch microseconds."""
    return df.withColumn(SLICE, floor_micros(F.unix_micros("ts"), slice_seconds))


def with_lookback_columns(
    df: DataFrame,
    keys: Sequence[str],
    lookback_rows: int,
    build_window_exprs: Callable[[str], list[str]],
    slice_seconds: int | None = HOUR,
) -> DataFrame:
    """Add SQL window expressions over up to ``lookback_rows`` preceding rows, ordered by ``ts``.

    ``build_window_exprs`` takes a ``PARTITION BY ... ORDER BY ...`` clause and returns aliased expressions.
    Only the first ``lookback_rows`` rows of a slice depend on other slices. They are computed in a
    second window over just the first and last ``lookback_rows`` rows of each slice. Rows must be
    unique by keys and ``ts``.

    Input that already has ``SLICE`` is assumed to be partitioned by it and some of the keys, and is not repartitioned.
    For histories known to be short, set ``slice_seconds`` to ``None`` to use a plain window without slicing.
    """
    slice_window, key_window = (
        f"PARTITION BY {', '.join(group)} ORDER BY ts"
        for group in ([*keys, SLICE], keys)
    )
    if slice_seconds is None:
        return df.selectExpr("*", *build_window_exprs(key_window))
    # Both branches of the union reuse this shuffle.
    sliced = (
        df
        if SLICE in df.columns
        else with_slice(df, slice_seconds).repartition(*keys, SLICE)
    )
    is_head = f"lag(ts, {lookback_rows}) OVER ({slice_window}) IS NULL AS _head"
    is_tail = f"lead(ts, {lookback_rows}) OVER ({slice_window}) IS NULL AS _tail"
    interior_rows = sliced.selectExpr(
        "*", is_head, *build_window_exprs(slice_window)
    ).filter("NOT _head")
    boundary_rows = (
        sliced.selectExpr("*", is_head, is_tail).filter("_head OR _tail").drop("_tail")
    )
    return interior_rows.union(
        boundary_rows.selectExpr("*", *build_window_exprs(key_window)).filter("_head")
    ).drop(SLICE, "_head")


def with_streaks(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    active_col: str,
    max_gap_seconds: int | None = None,
    slice_seconds: int = HOUR,
) -> DataFrame:
    """Add ``streak_start`` and a 1-based ``streak_position`` to each row.

    A row continues the previous row's streak if that row is active (``active_col``) and, when a limit
    is given, at most ``max_gap_seconds`` older. A streak is therefore a run of active rows plus the
    inactive row that ends it. Slices are linked using only their last rows.
    """
    micros = F.unix_micros(time_col)

    def continues_streak(window: WindowSpec, current_micros: Column) -> Column:
        previous_micros = F.lag(F.when(F.col(active_col), micros)).over(window)
        if max_gap_seconds is None:
            return previous_micros.isNotNull()
        return (
            current_micros - previous_micros <= max_gap_seconds * MICROS
        ).eqNullSafe(True)

    # Compute streaks within each slice independently.
    slice_window = Window.partitionBy(*keys, SLICE).orderBy(time_col)
    is_streak_start = F.col("_opens")
    row_no = F.col("_row_no")
    local_streaks = materialize(
        df.withColumn(SLICE, floor_micros(micros, slice_seconds))
        .withColumns(
            {
                "_opens": ~continues_streak(slice_window, micros),
                "_row_no": F.row_number().over(slice_window).cast("bigint"),
                "_first": F.first(micros).over(cumulative_window(slice_window)),
                "_is_last": F.lead(time_col).over(slice_window).isNull(),
            }
        )
        .withColumns(
            {
                "streak_start": F.max(F.when(is_streak_start, F.col(time_col))).over(
                    cumulative_window(slice_window)
                ),
                "streak_position": row_no
                + 1
                - F.max(F.when(is_streak_start, row_no)).over(
                    cumulative_window(slice_window)
                ),
            }
        )
    )

    # Summarize each slice by its last streak, which may span the whole slice and have started earlier.
    # A linked slice continues the streak from the latest earlier slice whose last streak started within it.
    key_window = Window.partitionBy(*keys).orderBy(SLICE)
    position = F.col("streak_position")
    total = F.col("_total")
    in_first_streak = position == row_no
    starts_in_slice = ~(F.col("_linked") & in_first_streak)
    preceding_slices = key_window.rowsBetween(Window.unboundedPreceding, -1)
    carryover = (
        local_streaks.filter("_is_last")
        .withColumns(
            {
                "_linked": continues_streak(key_window, F.col("_first")),
                "_total": F.sum(position).over(cumulative_window(key_window)),
            }
        )
        .select(
            *keys,
            SLICE,
            "_linked",
            F.max(F.when(starts_in_slice, F.col("streak_start")))
            .over(preceding_slices)
            .alias("_start"),
            (
                total
                - position
                - F.max(F.when(starts_in_slice, total - position)).over(
                    preceding_slices
                )
            ).alias("_before"),
        )
        .filter("_linked")
    )
    is_continuation = F.col("_linked") & in_first_streak
    return local_streaks.join(
        broadcast_if_small(carryover), [*keys, SLICE], "left"
    ).select(
        *df.columns,
        F.when(is_continuation, F.col("_start"))
        .otherwise(F.col("streak_start"))
        .alias("streak_start"),
        F.when(is_continuation, position + F.col("_before"))
        .otherwise(position)
        .alias("streak_position"),
    )
