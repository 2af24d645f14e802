"""Executor-side helpers for ``ticks`` that identify the rows a window needs and compute features for batches of windows.

Rows from all windows are flattened, newest first within each window, and ``window_ids`` maps each row to its window.
The module is pickled by value with the tasks, so executors need only NumPy and Arrow.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from metricwatch.operators.features import FORWARD_FILL_LIMIT, ROLLING_ROWS
from metricwatch.vocabulary import (
    FEATURE_COLUMNS,
    LOOKBACK_SECONDS,
    POD_METRICS,
    STEP_SECONDS,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TICK_FEATURES_SCHEMA = (
    f"tick bigint, pod string, ts bigint, {' double, '.join(FEATURE_COLUMNS)} double"
)
MARKED_SCHEMA = (
    f"pod string, at bigint, arrival bigint, {' double, '.join(POD_METRICS)} double, "
    "unused_from bigint, unused_until bigint"
)

# The rolling window size, plus one row to compute the oldest row's restart delta.
_LOOKBACK_ROWS = ROLLING_ROWS + 1
_NEVER = np.iinfo(np.int64).max


def _compute_completion_times(
    deliveries: pa.Table, group_starts: np.ndarray
) -> np.ndarray:
    """Return when all six metrics become available per pod and timestamp, or ``_NEVER`` if any delivery has a NaN gap."""
    available_at = np.maximum(
        deliveries["at"].to_numpy(), deliveries["arrival"].to_numpy()
    )
    is_missing = np.isnan([deliveries[name].to_numpy() for name in POD_METRICS])
    is_gap = is_missing & [
        deliveries[name].is_valid().to_numpy() for name in POD_METRICS
    ]
    first_available_at = np.minimum.reduceat(
        np.where(is_missing, _NEVER, available_at), group_starts, axis=1
    )
    return np.where(
        np.logical_or.reduceat(is_gap.any(axis=0), group_starts),
        _NEVER,
        first_available_at.max(axis=0),
    )


def mark_unused_spans(deliveries: pa.Table) -> pa.Table:
    """Annotate each delivery with an inclusive range of ticks whose features it cannot affect.

    A complete row is never dropped or forward-filled, so a tick with six of them needs no older rows for
    that pod. The range ends at the latest arrival in the input, since a later one may replace a value with a gap.
    """
    sort_keys = [("pod", "ascending"), ("at", "ascending")]
    deliveries = deliveries.select(["pod", "at", "arrival", *POD_METRICS]).sort_by(
        sort_keys
    )
    pod_ids = (
        deliveries["pod"]
        .combine_chunks()
        .dictionary_encode(null_encoding="encode")
        .indices.to_numpy()
    )
    is_group_start = np.append(
        True, (np.diff(pod_ids) != 0) | (np.diff(deliveries["at"].to_numpy()) != 0)
    )
    group_pod_ids = pod_ids[is_group_start]
    completion_times = _compute_completion_times(
        deliveries, np.flatnonzero(is_group_start)
    )
    newer_indices = np.arange(len(group_pod_ids))[:, None] + np.arange(
        1, LOOKBACK_SECONDS // STEP_SECONDS + 1
    )
    is_same_pod = (newer_indices < len(group_pod_ids)) & (
        group_pod_ids.take(newer_indices, mode="clip") == group_pod_ids[:, None]
    )
    newer_completion_times = np.sort(
        np.where(
            is_same_pod, completion_times.take(newer_indices, mode="clip"), _NEVER
        ),
        axis=1,
    )
    unused_from = newer_completion_times[
        np.cumsum(is_group_start) - 1, _LOOKBACK_ROWS - 1
    ]
    unused_until = np.full(len(deliveries), deliveries["arrival"].to_numpy().max())
    return deliveries.append_column("unused_from", [unused_from]).append_column(
        "unused_until", [unused_until]
    )


def _deduplicate_deliveries(
    window_ids: np.ndarray,
    timestamps: np.ndarray,
    values: np.ndarray,
    is_present: np.ndarray,
) -> tuple:
    """Deduplicate rows by window and timestamp, keeping each metric's first non-null value and treating NaN as a gap."""
    group_starts = np.flatnonzero(
        np.append(True, (np.diff(window_ids) != 0) | (np.diff(timestamps) != 0))
    )
    latest_indices = np.minimum.reduceat(
        np.where(is_present, np.arange(len(timestamps)), len(timestamps)),
        group_starts,
        axis=1,
    )
    values = np.take_along_axis(
        np.pad(values, ((0, 0), (0, 1)), constant_values=np.nan), latest_indices, axis=1
    )
    return window_ids[group_starts], timestamps[group_starts], values, ~np.isnan(values)


def _forward_fill(
    window_ids: np.ndarray, values: np.ndarray, is_present: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the forward-filled base features and the indices of complete rows. Restarts must be the last metric."""
    base_features = values.copy()
    is_missing = ~is_present
    for lag in range(1, FORWARD_FILL_LIMIT + 1):
        fill_mask = (
            is_missing[:, :-lag]
            & is_present[:, lag:]
            & (window_ids[lag:] == window_ids[:-lag])
        )
        np.copyto(base_features[:, :-lag], values[:, lag:], where=fill_mask)
        is_missing[:, :-lag] &= ~fill_mask
    restart_delta = base_features[-1, :-1] - base_features[-1, 1:]
    base_features[-1] = np.append(
        np.where(
            (np.diff(window_ids) == 0)
            & np.isfinite(restart_delta)
            & (restart_delta > 0),
            restart_delta,
            0.0,
        ),
        0.0,
    )
    return base_features, np.flatnonzero(~is_missing[:-1].any(axis=0))


def _compute_rolling_stats(values: np.ndarray, in_window: np.ndarray) -> list[pa.Array]:
    """Compute the mean and sample standard deviation of each column's finite, in-window values."""
    is_valid = in_window & np.isfinite(values)
    n_values = is_valid.sum(axis=0)
    mean = sum(np.where(is_valid, values, 0.0)) / n_values
    sum_of_squares = sum(np.where(is_valid, (values - mean) ** 2, 0.0))
    has_variance = values.min(axis=0, where=is_valid, initial=np.inf) < values.max(
        axis=0, where=is_valid, initial=-np.inf
    )
    return [
        pa.array(mean, mask=n_values == 0),
        pa.array(np.where(has_variance, np.sqrt(sum_of_squares / (n_values - 1)), 0.0)),
    ]


def compute_latest_features(
    batches: Iterator[pa.RecordBatch], redelivered: bool
) -> Iterator[pa.RecordBatch]:
    """Compute features for the latest complete row of each (tick, pod, rows) window, skipping windows without one."""
    for batch in batches:
        rows = batch["rows"].flatten()
        if not len(rows):
            continue
        window_ids, timestamps = (
            batch["rows"].value_parent_indices().to_numpy(),
            rows.field("at").to_numpy(),
        )
        values = np.array(
            [rows.field(name).to_numpy(zero_copy_only=False) for name in POD_METRICS]
        )
        is_present = np.array(
            [
                rows.field(name).is_valid().to_numpy(zero_copy_only=False)
                for name in POD_METRICS
            ]
        )
        if redelivered:
            window_ids, timestamps, values, is_present = _deduplicate_deliveries(
                window_ids, timestamps, values, is_present
            )
        with np.errstate(all="ignore"):
            base_features, complete_indices = _forward_fill(
                window_ids, values, is_present
            )
            valid_window_ids, window_offsets, window_sizes = np.unique(
                window_ids[complete_indices], return_index=True, return_counts=True
            )
            lags = np.arange(ROLLING_ROWS)[:, None]
            rolling_indices = complete_indices[
                window_offsets + np.minimum(lags, window_sizes - 1)
            ]
            rolling_stats = [
                column
                for feature in base_features
                for column in _compute_rolling_stats(
                    feature[rolling_indices], lags < window_sizes
                )
            ]
        latest_values = [
            pa.array(column[rolling_indices[0]])
            for column in (timestamps, *base_features)
        ]
        columns = [
            batch["tick"].take(valid_window_ids),
            batch["pod"].take(valid_window_ids),
            *latest_values,
            *rolling_stats,
        ]
        yield pa.record_batch(columns, ["tick", "pod", "ts", *FEATURE_COLUMNS])
