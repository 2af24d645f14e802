"""Compute exact quantiles for groups of any size in bounded memory.

Spark's ``percentile`` collects all distinct values of a group in one task, so it is used only for
small inputs. Larger inputs use iterative histogram refinement: the first pass counts values in
logarithmic bins and finds the bin containing each target rank, and later passes subdivide only those
bins. Two passes suffice unless a bin holds more than ``MAX_CELLS`` values, and only counts are shuffled.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricwatch.operators.history import cumulative_window
from metricwatch.sources.storage import (
    exceeds_row_limit,
    broadcast_if_small,
    materialize_summary,
)

QUARTILES = (0.25, 0.5, 0.75)
DIRECT_LIMIT = 500_000
MAX_CELLS = 1 << 18
# The relative rank error of ``percentile_approx`` is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 4_000

_BINS_PER_LOG_UNIT = 64


class OverlappingGroups(NamedTuple):
    """Groups that share rows: a row belongs to every ``key`` in ``members``, an array derived from column ``by``."""

    key: str
    by: str
    members: Column

    def columns(self, keys: Sequence[str]) -> list[str]:
        """Return the grouping columns to use before exploding: ``keys`` with ``key`` replaced by ``by``."""
        return [self.by if name == self.key else name for name in keys]

    def unfold(self, rows: DataFrame) -> DataFrame:
        """Explode each row into one row per group it belongs to."""
        return rows.withColumn(self.key, F.explode(self.members))


def _log_bin(value: Column) -> Column:
    magnitude = F.floor(F.log(F.abs(value)) * _BINS_PER_LOG_UNIT)
    return (F.zeroifnull(magnitude) * 3 + F.signum(value).cast("int")).alias("bin")


def _aggregate_bins(values: DataFrame, *cell: Column | str) -> DataFrame:
    """Compute each bin's row count (``size``), minimum (``low``) and maximum (``high``)."""
    min_max_aggs = F.min("value").alias("low"), F.max("value").alias("high")
    return values.groupBy(*cell).agg(F.count("*").alias("size"), *min_max_aggs)


def _add_bin_offsets(bins: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Add ``below``, the number of values in the preceding bins of the same group."""
    offset = F.sum("size").over(
        cumulative_window(Window.partitionBy(*group_keys).orderBy("low"))
    ) - F.col("size")
    return bins.select(*group_keys, "size", "low", "high", offset.alias("below"))


def _select_bins_at_rank(bins: DataFrame) -> DataFrame:
    """Keep the bin containing ``rank`` and make the rank relative to the start of that bin."""
    rank = F.col("rank")
    return (
        bins.withColumn("rank", rank - F.col("below"))
        .filter((rank >= 0) & (rank < F.col("size")))
        .drop("below")
    )


def compute_exact_quantiles(
    values: DataFrame,
    keys: Sequence[str],
    probabilities: Sequence[float],
    overlap: OverlappingGroups | None = None,
) -> DataFrame:
    """Compute each group's count ``n`` and exact ``quantiles`` of ``value``, which must be finite or null.

    Quantile p is linearly interpolated at position p * (n - 1) of the sorted values. Groups with only
    nulls are omitted. When large groups ``overlap``, their histograms are merged from partial
    histograms of the shared rows, and only values in the target bins are exploded per group.
    """
    values = values.select(
        *(overlap.columns(keys) if overlap else keys), "value"
    ).filter("value IS NOT NULL")
    group_values = overlap.unfold(values) if overlap else values
    if exceeds_row_limit(group_values, DIRECT_LIMIT):
        return _refine_quantiles(values, keys, probabilities, overlap)
    quantiles = F.percentile("value", list(probabilities))
    return group_values.groupBy(*keys).agg(
        F.count("*").alias("n"), quantiles.alias("quantiles")
    )


def _refine_quantiles(
    values: DataFrame,
    keys: Sequence[str],
    probabilities: Sequence[float],
    overlap: OverlappingGroups | None,
) -> DataFrame:
    """Iteratively refine bins to find the two values that bracket each quantile, then interpolate."""
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    positions = [(F.col("n") - 1) * probability for probability in probabilities]
    ranks = F.array(
        *[
            round_fn(position)
            for position in positions
            for round_fn in (F.floor, F.ceil)
        ]
    )

    if overlap:
        partial_bins = overlap.unfold(
            _aggregate_bins(values, *overlap.columns(keys), _log_bin(value))
        ).groupBy(*keys, "bin")
        bins = partial_bins.agg(
            F.sum("size").alias("size"),
            F.min(low).alias("low"),
            F.max(high).alias("high"),
        )
    else:
        bins = _aggregate_bins(values, *keys, _log_bin(value))
    histogram = _add_bin_offsets(bins, keys).withColumn(
        "n", F.sum("size").over(Window.partitionBy(*keys))
    )
    target_bins = materialize_summary(
        _select_bins_at_rank(
            histogram.select("*", F.posexplode(ranks).alias("slot", "rank"))
        )
    )
    if overlap:
        join_keys = [name for name in keys if name != overlap.key]
        unresolved_bins = (
            broadcast_if_small(target_bins)
            .filter(low < high)
            .select(*join_keys, _log_bin(low))
        )
        values = overlap.unfold(
            values.select("*", _log_bin(value)).join(
                unresolved_bins, [*join_keys, "bin"], "semi"
            )
        )

    sub_bin = F.when(F.col("size") <= MAX_CELLS, value).otherwise(
        F.floor((value - low) / (high - low) * MAX_CELLS)
    )
    target_keys = [*keys, "n", "slot", "rank"]
    while not target_bins.filter(low < high).isEmpty():
        candidates = values.join(
            broadcast_if_small(target_bins).filter(low < high), list(keys)
        ).filter(value.between(low, high))
        refined_bins = _select_bins_at_rank(
            _add_bin_offsets(
                _aggregate_bins(candidates, *target_keys, sub_bin), target_keys
            )
        )
        target_bins = materialize_summary(
            target_bins.filter(low == high).unionByName(refined_bins)
        )

    def interpolate_quantile(index: int) -> Column:
        lower, upper = (
            F.max(F.when(F.col("slot") == 2 * index + side, low)) for side in (0, 1)
        )
        return lower + (upper - lower) * (positions[index] - F.floor(positions[index]))

    quantiles = F.array(
        *[interpolate_quantile(index) for index in range(len(probabilities))]
    )
    return target_bins.groupBy(*keys, "n").agg(quantiles.alias("quantiles"))


def approx_quantiles_agg(probabilities: Sequence[float]) -> Column:
    """Return an aggregate expression that approximates quantiles of ``value`` in a single pass."""
    return F.percentile_approx("value", list(probabilities), SKETCH_ACCURACY)


def compute_approx_quantiles(
    values: DataFrame, keys: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Approximate ``compute_exact_quantiles`` in a single pass, with a rank error of at most 0.025 percent."""
    return values.groupBy(*keys).agg(
        F.count("value").alias("n"),
        approx_quantiles_agg(probabilities).alias("quantiles"),
    )
