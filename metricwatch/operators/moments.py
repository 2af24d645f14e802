"""Executor-side aggregation for correlations: reduces rows to the moments of each column pair.

The module is pickled by value with the tasks, so executors need only NumPy and Arrow.
"""

import sys
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Statistics of column a over rows where column b is also finite. "squares" and "products" use centered values.
_COLUMN_STATS = ("mean", "squares", "low", "high")
_PAIR_STATS_SCHEMA = ", ".join(
    f"{name}_{side} double" for name in _COLUMN_STATS for side in "ab"
)
MOMENTS_SCHEMA = f"a_no int, b_no int, n bigint, products double, {_PAIR_STATS_SCHEMA}"


def compute_pairwise_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reduce batches of up to 63 double columns to one ``MOMENTS_SCHEMA`` row per pair with jointly finite values."""
    with np.errstate(over="ignore", invalid="ignore"):
        partials = (
            _compute_dense_moments(rows)
            for batch in batches
            if len(batch)
            for rows in _group_by_finite_columns(batch)
        )
        total = next(partials, None)
        total = total and reduce(_merged, partials, total)
    if total:
        a, b = np.triu(total["n"]).nonzero()
        columns = {"a_no": a.astype(np.int32), "b_no": b.astype(np.int32)}
        columns |= {name: total[name][a, b] for name in ("n", "products")}
        for name in _COLUMN_STATS:
            columns |= {f"{name}_a": total[name][a, b], f"{name}_b": total[name][b, a]}
        yield pa.record_batch(columns)


def _group_by_finite_columns(batch: pa.RecordBatch) -> list[np.ndarray]:
    """Group rows by which columns are finite. There are few groups because values go missing per metric."""
    rows = np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in batch.columns]
    )
    bitmasks = np.isfinite(rows) @ (1 << np.arange(rows.shape[1]))
    order = np.argsort(bitmasks)
    return np.split(rows[order], np.diff(bitmasks[order]).nonzero()[0] + 1)


def _compute_dense_moments(rows: np.ndarray) -> dict[str, np.ndarray]:
    is_finite = np.isfinite(rows[0])
    both_finite = np.outer(is_finite, is_finite)
    mean = rows.mean(axis=0)
    centered = np.where(is_finite, rows - mean, 0)
    products = np.einsum("ra,rb->ab", centered, centered)
    return {
        "n": both_finite * len(rows),
        "products": np.where(both_finite, products, 0),
        "mean": np.where(both_finite, mean[:, None], 0),
        "squares": np.where(both_finite, products.diagonal()[:, None], 0),
        "low": np.where(both_finite, rows.min(axis=0)[:, None], np.inf),
        "high": np.where(both_finite, rows.max(axis=0)[:, None], -np.inf),
    }


def _merged(
    one: dict[str, np.ndarray], other: dict[str, np.ndarray]
) -> dict[str, np.ndarray]:
    """Merge centered moments without catastrophic cancellation, following Chan, Golub and LeVeque (1979)."""
    n = one["n"] + other["n"]
    weight = other["n"] / np.maximum(n, 1)
    delta = other["mean"] - one["mean"]
    weighted_delta = one["n"] * weight * delta
    return {
        "n": n,
        "products": one["products"] + other["products"] + weighted_delta * delta.T,
        "mean": one["mean"] + weight * delta,
        "squares": one["squares"] + other["squares"] + weighted_delta * delta,
        "low": np.minimum(one["low"], other["low"]),
        "high": np.maximum(one["high"], other["high"]),
    }
