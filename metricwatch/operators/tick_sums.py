"""Executor-side functions for ``build_live_pod_metrics``: buffer samples for open ticks and aggregate closed ticks.

Each sample is stored once, with the numbers of the ``first`` and ``last`` tick it is visible to. Ticks are evaluated in
blocks. Timestamps are epoch microseconds. The module is pickled by value, so executors don't need the library installed.
"""

import io
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql.streaming.state import GroupState

from metricwatch.functions.times import MICROS
from metricwatch.operators.counters import EXTRAPOLATION_THRESHOLD_FACTOR
from metricwatch.operators.grid import LOOKBACK_MICROS
from metricwatch.vocabulary import LOOKBACK_SECONDS, POD_METRICS, STEP_SECONDS

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A tick's oldest grid timestamp has its own five-minute lookback.
MAX_LOOKBACK_MICROS = 2 * LOOKBACK_MICROS
SUMS_SCHEMA = "pod string, block bigint, metric_no int, bucket int, start int, n_ticks int, sums binary"
WINDOWS_SCHEMA = f"tick bigint, pod string, rows array<struct<at:bigint,{':double,'.join(POD_METRICS)}:double>>"

_TICKS_PER_BLOCK = 120
_STEP_MICROS = STEP_SECONDS * MICROS
_N_STEPS = LOOKBACK_SECONDS // STEP_SECONDS + 1
_SERIES_KEYS = ["series_id", "has_id"]


def _build_time_grid(ticks: np.ndarray) -> np.ndarray:
    """Return the grid timestamps for each tick, in descending order."""
    return (ticks - ticks % _STEP_MICROS)[:, None] - np.arange(_N_STEPS) * _STEP_MICROS


def _compute_counter_rates(
    ts: np.ndarray,
    values: np.ndarray,
    first_idx: np.ndarray,
    last_idx: np.ndarray,
    window_end: np.ndarray,
) -> np.ndarray:
    """NumPy version of ``compute_counter_rates``, for windows ending at ``window_end`` with samples ``first_idx`` to ``last_idx``."""
    is_reset = values[1:] < values[:-1]
    pre_reset_values = values[:-1][is_reset]
    cum_resets = np.append(0, is_reset.cumsum())
    first_reset = cum_resets[first_idx]
    n_resets = cum_resets[last_idx] - cum_resets[first_idx]
    correction = np.zeros(len(window_end))
    for n in range(n_resets.max(initial=0)):
        correction[n_resets > n] += pre_reset_values[first_reset[n_resets > n] + n]
    first_value = values[first_idx]
    first_ts = ts[first_idx]
    last_ts = ts[last_idx]
    increase = correction - first_value + values[last_idx]
    span = (last_ts - first_ts) / MICROS
    avg_interval = span / (last_idx - first_idx)
    start_gap, end_gap = (
        np.where(
            seconds >= EXTRAPOLATION_THRESHOLD_FACTOR * avg_interval,
            avg_interval / 2,
            seconds,
        )
        for seconds in (
            (first_ts - window_end + LOOKBACK_MICROS) / MICROS,
            (window_end - last_ts) / MICROS,
        )
    )
    start_gap = np.where(
        (increase > 0) & (first_value >= 0),
        np.fmin(start_gap, span * first_value / increase),
        start_gap,
    )
    return increase * (span + start_gap + end_gap) / span / LOOKBACK_SECONDS


def _accumulate_series(
    sums: np.ndarray,
    tick_numbers: np.ndarray,
    interval: int,
    is_counter: bool,
    ts,
    values,
    first_tick,
) -> None:
    """Add one series' values as of each of ``tick_numbers`` to ``sums``, a total and a count per tick and grid timestamp."""
    ticks = tick_numbers * interval
    starts = ts.searchsorted(ticks - MAX_LOOKBACK_MICROS)
    counts = ts.searchsorted(ticks, "right") - starts
    tick_idx = np.arange(len(ticks)).repeat(counts)
    sample_idx = (
        np.arange(len(tick_idx)) + (starts + counts - counts.cumsum())[tick_idx]
    )
    has_arrived = first_tick[sample_idx] <= tick_numbers[tick_idx]
    ts = ts[sample_idx[has_arrived]]
    values = values[sample_idx[has_arrived]]
    tick_idx = tick_idx[has_arrived]

    # Offset each tick's samples into a disjoint time range, so one vectorized binary search covers all ticks.
    offsets = np.arange(len(ticks)) * 2 * MAX_LOOKBACK_MICROS - ticks
    grid = _build_time_grid(ticks)
    shifted_ts = ts + offsets[tick_idx]
    shifted_ends = grid + offsets[:, None]
    first_idx = shifted_ts.searchsorted(shifted_ends - LOOKBACK_MICROS)
    last_idx = shifted_ts.searchsorted(shifted_ends, "right") - 1
    has_value = (first_idx <= last_idx) & (grid >= ticks[:, None] - LOOKBACK_MICROS)
    if is_counter:
        has_value[has_value.copy()] = ts[first_idx[has_value]] < ts[last_idx[has_value]]
        sums[0][has_value] += _compute_counter_rates(
            ts, values, first_idx[has_value], last_idx[has_value], grid[has_value]
        )
    else:
        has_value[has_value.copy()] = ~np.isnan(values[last_idx[has_value]])
        sums[0][has_value] += values[last_idx[has_value]]
    sums[1] += has_value


def _deduplicate_series(
    indices: np.ndarray, ts: np.ndarray, values: np.ndarray, first_tick: np.ndarray
) -> np.ndarray:
    """Sort one series' row ``indices`` by time and deduplicate on (timestamp, value), keeping the earliest arrival."""
    value_key = np.nan_to_num(values[indices], nan=-np.inf)
    order = np.lexsort((first_tick[indices], value_key, ts[indices]))
    indices = indices[order]
    value_key = value_key[order]
    return indices[
        np.append(True, (np.diff(ts[indices]) != 0) | (value_key[1:] != value_key[:-1]))
    ]


def _compute_block_sums(
    series_indices: list[np.ndarray],
    tick_numbers: np.ndarray,
    interval: int,
    is_counter: bool,
    *columns,
) -> bytes:
    """Sum the given series and compress the result. Adjacent ticks have nearly the same values, so they compress well."""
    sums = np.zeros((2, len(tick_numbers), _N_STEPS))
    with np.errstate(all="ignore"):
        for indices in series_indices:
            _accumulate_series(
                sums,
                tick_numbers,
                interval,
                is_counter,
                *(column[indices] for column in columns),
            )
    return pa.compress(sums.tobytes(), "zstd", asbytes=True)


def compute_partial_sums(
    key: tuple, samples: pd.DataFrame, interval: int
) -> pd.DataFrame:
    """Compute a bucket's partial sums, as one ``SUMS_SCHEMA`` row per pod, metric and block of ticks."""
    ts, values, first_tick, last_tick = (
        samples[name].to_numpy() for name in ("at", "value", "first", "last")
    )
    blocks, partial_sums = {}, []
    for (*metric_key, _, _), indices in sorted(
        samples.groupby(
            ["pod", "metric_no", "is_counter", *_SERIES_KEYS]
        ).indices.items()
    ):
        indices = _deduplicate_series(indices, ts, values, first_tick)
        first_block, last_block = (
            first_tick[indices] // _TICKS_PER_BLOCK,
            last_tick[indices] // _TICKS_PER_BLOCK,
        )
        for block in np.unique(
            [
                np.minimum(first_block + n, last_block)
                for n in range((last_block - first_block).max() + 1)
            ]
        ):
            blocks.setdefault((*metric_key, block), []).append(
                indices[(first_block <= block) & (block <= last_block)]
            )
    for (pod, metric_no, is_counter, block), series_indices in blocks.items():
        indices = np.concatenate(series_indices)
        block_start = block * _TICKS_PER_BLOCK
        tick_numbers = np.arange(
            max(first_tick[indices].min(), block_start),
            min(last_tick[indices].max() + 1, block_start + _TICKS_PER_BLOCK),
        )
        sums = _compute_block_sums(
            series_indices, tick_numbers, interval, is_counter, ts, values, first_tick
        )
        partial_sums.append(
            (
                pod,
                block,
                metric_no,
                key[0],
                tick_numbers[0] - block_start,
                len(tick_numbers),
                sums,
            )
        )
    return pd.DataFrame(
        partial_sums,
        columns=["pod", "block", "metric_no", "bucket", "start", "n_ticks", "sums"],
    )


def emit_closed_ticks(
    key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState, *, interval: int
) -> Iterator[pd.DataFrame]:
    """Emit a bucket's partial sums for ticks up to the watermark, keeping the samples that later ticks need in state."""
    last_closed_tick = state.getCurrentWatermarkMs() * 1000 // interval
    frames = (
        []
        if state.hasTimedOut
        else [chunk.drop(columns=["bucket", "expires"]) for chunk in chunks]
    )
    if state.exists:
        buffered = pd.read_parquet(io.BytesIO(state.get[0]), use_threads=False)
        frames.append(buffered)
        if len(ready := buffered[buffered["first"] <= last_closed_tick]):
            yield compute_partial_sums(
                key,
                ready.assign(last=np.minimum(ready["last"], last_closed_tick)),
                interval,
            )
    samples = pd.concat(frames, ignore_index=True)
    samples = samples.assign(first=np.maximum(samples["first"], last_closed_tick + 1))[
        samples["last"] > last_closed_tick
    ]
    if samples.empty:
        state.remove()
        return
    state.update((samples.to_parquet(index=False, compression="zstd"),))
    # Subtract 1 ms because a timeout fires only once the watermark exceeds its timestamp.
    state.setTimeoutTimestamp(int(samples["first"].min()) * interval // 1000 - 1)


def merge_partial_sums(
    key: tuple[pa.Scalar, ...], partial_sums: pa.Table, interval: int
) -> pa.Table:
    """Merge all buckets' partial sums for one pod and block into one ``WINDOWS_SCHEMA`` row per tick with data."""
    pod, block = (part.as_py() for part in key)
    sums = np.zeros((len(POD_METRICS), 2, _TICKS_PER_BLOCK, _N_STEPS))
    for record in partial_sums.sort_by("bucket").to_pylist():
        sums_view = sums[
            record["metric_no"],
            :,
            record["start"] : record["start"] + record["n_ticks"],
        ]
        sums_view += np.frombuffer(
            pa.decompress(record["sums"], sums_view.nbytes, "zstd")
        ).reshape(sums_view.shape)
    ticks = (block * _TICKS_PER_BLOCK + np.arange(_TICKS_PER_BLOCK)) * interval
    has_row = sums[:, 1].any(axis=0)
    metrics = [
        pa.array(total[has_row], mask=count[has_row] == 0) for total, count in sums
    ]
    rows = pa.StructArray.from_arrays(
        [pa.array(_build_time_grid(ticks)[has_row]), *metrics], ["at", *POD_METRICS]
    )
    row_counts = has_row.sum(axis=1)
    windows = pa.ListArray.from_arrays(
        np.append(0, row_counts[row_counts > 0].cumsum()), rows
    )
    return pa.table(
        {
            "tick": ticks[row_counts > 0],
            "pod": pa.repeat(pod, len(windows)),
            "rows": windows,
        }
    )
