"""Executor-side isolation forest functions: grow a single tree and score a batch of rows.

Trees follow Liu, Ting and Zhou, "Isolation Forest" (2008). Leaves are found by bitmap intersection
instead of tree traversal, following Lucchese et al., "QuickScorer" (2015). The module is pickled
by value, so executors need only NumPy and Arrow.
"""

import math
import operator
import sys
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEAF = -1
NODE_COLUMNS = (
    "node_no",
    "feature_no",
    "split",
    "left_no",
    "right_no",
    "n_rows",
    "depth",
)

_EULER_GAMMA = 0.5772156649
# Path lengths are summed as fixed-point integers, so ties are exact regardless of summation order.
_FIXED_POINT_SCALE = 2**42
_WORD_BITS = 64
# Block sizes are small enough for the working arrays to stay in the CPU cache.
_LEAVES_PER_BLOCK = 4_096
_ROWS_PER_BLOCK = 384


def average_path_length(n_rows: np.ndarray) -> np.ndarray:
    """Return the expected number of additional splits needed to isolate one of ``n_rows`` rows."""
    n_clipped = np.maximum(n_rows, 3)
    return np.where(
        n_rows > 2,
        2 * (np.log(n_clipped - 1) + _EULER_GAMMA) - 2 * (n_clipped - 1) / n_clipped,
        n_rows == 2,
    )


def grow_tree(
    sample: np.ndarray, feature_fraction: float, rng: np.random.Generator
) -> list[tuple]:
    """Grow a tree on a matrix of scaled rows and return its nodes in breadth-first order as ``NODE_COLUMNS`` tuples."""
    n_features = sample.shape[1]
    feature_subset = np.sort(
        rng.permutation(n_features)[: max(1, int(feature_fraction * n_features))]
    )
    max_depth = math.ceil(math.log2(len(sample)))
    draws = rng.random((2 * len(sample), 2)).tolist()
    queue = [(sample[:, feature_subset], 0)]
    nodes = []
    for node_no, (rows, depth) in enumerate(queue):
        splittable_columns = ()
        if depth < max_depth and len(rows) > 1:
            mins, maxs = rows.min(axis=0), rows.max(axis=0)
            splittable_columns = np.flatnonzero(mins < maxs)
        if not len(splittable_columns):
            nodes.append((node_no, LEAF, 0.0, LEAF, LEAF, len(rows), depth))
            continue
        feature_draw, split_draw = draws[node_no]
        column = splittable_columns[int(feature_draw * len(splittable_columns))]
        low = float(mins[column])
        high = float(maxs[column])
        split = low * (1 - split_draw) + high * split_draw
        if not low <= split < high:
            split = low
        nodes.append(
            (
                node_no,
                int(feature_subset[column]),
                split,
                len(queue),
                len(queue) + 1,
                len(rows),
                depth,
            )
        )
        left_mask = rows[:, column] <= split
        queue += [(rows[left_mask], depth + 1), (rows[~left_mask], depth + 1)]
    return nodes


def _compute_leaf_bounds(
    nodes: pa.Table, n_features: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each leaf's (low, high] bounds in scaled feature space, and its path length.

    Each tree is padded with unreachable leaves to a multiple of the bitmap word size.
    """
    nodes = nodes.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])
    node_no, feature, split, left_no, right_no, n_rows, depth = (
        nodes[name].to_numpy() for name in NODE_COLUMNS
    )
    tree_idx = np.unique(nodes["tree_no"].to_numpy(), return_inverse=True)[1]
    tree_offset = tree_idx * (node_no.max() + 1)
    low, high = (
        np.full((len(tree_idx), n_features), bound) for bound in (-np.inf, np.inf)
    )
    for level in range(depth.max()):
        parent = np.flatnonzero((depth == level) & (feature != LEAF))
        left, right = (
            np.searchsorted(tree_offset + node_no, (tree_offset + child_no)[parent])
            for child_no in (left_no, right_no)
        )
        low[left] = low[right] = low[parent]
        high[left] = high[right] = high[parent]
        np.minimum.at(high, (left, feature[parent]), split[parent])
        np.maximum.at(low, (right, feature[parent]), split[parent])

    leaves = np.flatnonzero(feature == LEAF)
    leaves_per_tree = np.bincount(tree_idx[leaves])
    padding_idx = np.repeat(leaves_per_tree.cumsum(), -leaves_per_tree % _WORD_BITS)
    path_length = (
        depth * _FIXED_POINT_SCALE
        + np.rint(average_path_length(n_rows) * _FIXED_POINT_SCALE).astype(np.int64)
    )[leaves]
    return tuple(
        np.insert(array, padding_idx, 0, axis=0)
        for array in (low[leaves], high[leaves], path_length)
    )


def _build_leaf_bitmap_index(
    low: np.ndarray, high: np.ndarray, path_length: np.ndarray
) -> dict:
    """Build each feature's bin edges (``cuts``) and a bitmap of the leaves reachable from each bin (``allows``)."""
    bin_edges = [
        np.unique(np.concatenate([lows, highs, [np.inf]]))
        for lows, highs in zip(low.T, high.T)
    ]
    leaf_bitmaps = [
        np.packbits(
            (lows < edges[:, None]) & (edges[:, None] <= highs),
            axis=1,
            bitorder="little",
        ).view("<u8")
        for lows, highs, edges in zip(low.T.copy(), high.T.copy(), bin_edges)
    ]
    # An all-zero word indexes one position past its leaves, so pad each word with a path length of 0.
    return {
        "cuts": bin_edges,
        "allows": leaf_bitmaps,
        "path_length": np.pad(path_length.reshape(-1, _WORD_BITS), ((0, 0), (0, 1))),
    }


def pack_forest(
    nodes: pa.Table,
    scaler: list[dict],
    sample_size: int,
    input_columns: tuple[str, ...],
    base_forest: dict | None = None,
) -> dict:
    """Pack a model so that ``score_matrix`` can score matrices with the given ``input_columns``.

    ``base_forest`` is a packed model with the same scaler whose trees are a prefix of this model's trees. Its leaf
    blocks are reused.
    """
    shared_blocks, n_shared = (
        (base_forest["blocks"], base_forest["n_trees"]) if base_forest else ([], 0)
    )
    tree_numbers, tree_idx = np.unique(nodes["tree_no"].to_numpy(), return_inverse=True)
    leaf_arrays = (
        _compute_leaf_bounds(nodes.filter(tree_idx >= n_shared), len(scaler))
        if n_shared < len(tree_numbers)
        else [()]
    )
    block_starts = range(0, len(leaf_arrays[0]), _LEAVES_PER_BLOCK)
    new_blocks = [
        _build_leaf_bitmap_index(
            *(array[start : start + _LEAVES_PER_BLOCK] for array in leaf_arrays)
        )
        for start in block_starts
    ]
    return {
        "inputs": [input_columns.index(entry["feature"]) for entry in scaler],
        "center": np.array([entry["center"] for entry in scaler]),
        "scale": np.array([entry["scale"] for entry in scaler]),
        "blocks": shared_blocks + new_blocks,
        "n_trees": len(tree_numbers),
        "usual_total": len(tree_numbers)
        * max(float(average_path_length(np.array(sample_size))), 1),
    }


def _sum_path_lengths(block: dict, scaled: np.ndarray) -> np.ndarray:
    """Sum each row's path lengths over a leaf block, finding its leaves by intersecting the per-feature bitmaps."""
    bin_indices = [
        np.searchsorted(edges, values) for edges, values in zip(block["cuts"], scaled.T)
    ]
    word_offset = np.arange(len(block["path_length"])) * (_WORD_BITS + 1)
    total = np.empty(len(scaled), np.int64)
    for start in range(0, len(scaled), _ROWS_PER_BLOCK):
        rows = slice(start, start + _ROWS_PER_BLOCK)
        leaf_masks = (
            bitmaps.take(bin_idx[rows], axis=0)
            for bitmaps, bin_idx in zip(block["allows"], bin_indices)
        )
        bit_idx = np.bitwise_count(reduce(operator.iand, leaf_masks) - np.uint64(1))
        total[rows] = block["path_length"].take(word_offset + bit_idx).sum(axis=1)
    return total


def score_matrix(
    forest: dict, matrix: np.ndarray, totals_cache: dict | None = None
) -> np.ndarray:
    """Return each row's anomaly score in (0, 1], or NaN if a feature that the model uses isn't finite.

    Calls on the same matrix can share a ``totals_cache``, so blocks common to their models are evaluated only once.
    """
    values = matrix[:, forest["inputs"]]
    with np.errstate(over="ignore", invalid="ignore"):
        scaled = np.nan_to_num((values - forest["center"]) / forest["scale"])
    totals = {} if totals_cache is None else totals_cache
    totals |= {
        id(block): _sum_path_lengths(block, scaled)
        for block in forest["blocks"]
        if id(block) not in totals
    }
    total = sum(totals[id(block)] for block in forest["blocks"])
    return np.where(
        np.isfinite(values).all(axis=1),
        np.exp2(-total / _FIXED_POINT_SCALE / forest["usual_total"]),
        np.nan,
    )


def as_matrix(columns) -> np.ndarray:
    """Stack Arrow double columns into a NumPy matrix, converting nulls to NaN."""
    return np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in columns]
    )
