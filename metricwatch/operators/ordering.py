"""Row numbers and running totals without sorting a whole table, or a whole key, in one task."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricwatch.functions.times import HOUR, floor_time
from metricwatch.operators.history import cumulative_window
from metricwatch.sources.storage import materialize


def _compute_block_offsets(
    block_totals: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Replace each block's totals with the sum over its key's earlier blocks (an exclusive prefix sum)."""
    if keys:
        key_window = cumulative_window(Window.partitionBy(*keys).orderBy("_block"))
        return block_totals.withColumns(
            {name: F.sum(name).over(key_window) - F.col(name) for name in columns}
        )
    table = block_totals.toArrow().sort_by("_block")
    prefix_sums = {
        name: list(accumulate(table[name].to_pylist(), initial=0))[:-1]
        for name in columns
    }
    offsets = pa.table({"_block": table["_block"], **prefix_sums}, table.schema)
    return F.broadcast(
        block_totals.sparkSession.createDataFrame(offsets, block_totals.schema)
    )


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    block_expr: Column,
    order_by: Sequence[Column | str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add a per-key running total, ordered by ``order_by``, for each of the non-null ``amounts``.

    ``block_expr`` partitions a key's rows into blocks and must be non-decreasing along ``order_by``. Totals
    are computed within each block, then offset by the sum of earlier blocks. Without keys, one row per block is
    collected to the driver, so the block count must not grow with the row count: use days or score ranges.
    """
    with_block = df.withColumn("_block", block_expr)
    block_window = cumulative_window(
        Window.partitionBy(*keys, "_block").orderBy(*order_by)
    )
    offset_columns = {name: f"_before_{name}" for name in amounts}
    block_totals = with_block.groupBy(*keys, "_block").agg(
        *[F.sum(amounts[name]).alias(offset_columns[name]) for name in amounts]
    )
    return (
        with_block.withColumns(
            {name: F.sum(amount).over(block_window) for name, amount in amounts.items()}
        )
        .join(
            _compute_block_offsets(block_totals, keys, list(offset_columns.values())),
            [*keys, "_block"],
        )
        .withColumns(
            {name: F.col(name) + F.col(offset_columns[name]) for name in amounts}
        )
        .drop("_block", *offset_columns.values())
    )


def add_point_numbers(df: DataFrame) -> DataFrame:
    """Add ``point_no``, a 1-based row number per pod, ordered by ``ts`` and then ``row_id``."""
    return add_running_totals(
        df, ["pod"], floor_time("ts", HOUR), ["ts", "row_id"], {"point_no": F.lit(1)}
    )


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number using a distributed sort. Only one summary row per partition is collected."""
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {"_part": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    partition_stats = (
        sorted_df.groupBy("_part").agg(F.min("_id"), F.count("*")).collect()
    )
    offsets = [0] * (
        max((partition_id for partition_id, _, _ in partition_stats), default=0) + 1
    )
    next_row_no = 1
    for partition_id, first_id, row_count in sorted(partition_stats):
        offsets[partition_id] = next_row_no - first_id
        next_row_no += row_count
    return sorted_df.withColumn(
        output_col, F.col("_id") + F.get(F.lit(offsets), F.col("_part"))
    ).drop("_part", "_id")
