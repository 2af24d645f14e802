"""Exact substring deduplication across documents, using one suffix array per corpus shard.

The arrays are built by grouping suffixes by their longest Lyndon prefix, without recursion (Baier, "Linear-time
suffix sorting", 2016). The algorithm is sequential within a text, so it is vectorized across thousands of shards.
"""

import numpy as np
from pyspark.sql import DataFrame

from metricwatch.llm.arrays import (
    Stream,
    texts_to_bytes,
    lengths_to_offsets,
    portions,
    concat_ranges,
    find_runs,
)
from metricwatch.llm.blocks import DocumentBlocks
from metricwatch.llm.repeats import RepeatSearch, Shards, remove_repeats

_END_SENTINEL = 0
_SYMBOLS_PER_BATCH = 1 << 19


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 50, block_bytes: int = 8 << 20
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed ``spans`` (zero-based,
    end-exclusive byte offsets) and the ``kept`` UTF-8 bytes. Removal may split a multi-byte character. Substrings are
    matched against the original input and never cross document boundaries.

    Null text is treated as empty. Rows with the same id, including duplicate rows, are not deduplicated against each
    other, and null ids sort last. Other columns are ignored, and empty input returns no rows. Each task holds one
    block of about ``block_bytes``, or a single longer text.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    search = RepeatSearch(
        Stream.of_bytes,
        min_bytes,
        within_documents=False,
        find=_find_cross_document_repeats,
    )
    return remove_repeats(DocumentBlocks(docs, block_bytes), search).withColumnRenamed(
        "n_units", "n_bytes"
    )


def build_suffix_arrays(symbols: np.ndarray) -> np.ndarray:
    """Build suffix arrays for concatenated texts, each at its text's offset. 0 must end each text and occur nowhere else."""
    ends = (symbols == _END_SENTINEL).nonzero()[0] + 1
    starts = np.append(0, ends[:-1])
    group_ids, next_smaller = _build_lyndon_groups(symbols, starts, ends)
    return _emit_groups(group_ids, next_smaller, starts, ends)


def _find_cross_document_repeats(shards: Shards, window: int) -> np.ndarray:
    data, offsets = texts_to_bytes(shards.texts)
    shard_bounds = lengths_to_offsets(shards.shard_sizes)
    repeat_masks = [np.zeros(0, bool)]
    for chunk in portions(np.diff(offsets[shard_bounds]), _SYMBOLS_PER_BATCH):
        start = shard_bounds[chunk.start]
        stop = shard_bounds[chunk.stop]
        shard_ends = offsets[shard_bounds[1:][chunk]] - offsets[start]
        text = data[offsets[start] : offsets[stop]]
        lengths = np.diff(offsets[start : stop + 1])
        repeat_masks.append(
            _find_repeated_windows(
                text, shard_ends, lengths, shards.owners[start:stop], window
            )
        )
    return np.concatenate(repeat_masks)


def _find_repeated_windows(
    data: np.ndarray,
    shard_ends: np.ndarray,
    lengths: np.ndarray,
    owners: np.ndarray,
    window: int,
):
    """Flag windows that also occur under a smaller owner id. Equal windows are adjacent in suffix order."""
    n_windows = lengths - window + 1
    window_starts = concat_ranges(lengths_to_offsets(lengths)[:-1], n_windows)
    window_ids = np.full(len(data), -1)
    window_ids[window_starts] = np.arange(len(window_starts))
    suffixes = build_suffix_arrays(
        np.insert(data.astype(np.int16) + 1, shard_ends, _END_SENTINEL)
    )
    sorted_windows = np.insert(window_ids, shard_ends, -1)[suffixes]
    sorted_windows = sorted_windows[sorted_windows >= 0]

    substrings = np.ndarray(len(data) - window + 1, f"S{window}", data, strides=1)
    run_starts, counts = find_runs(substrings[window_starts[sorted_windows]])
    sorted_owners = owners.repeat(n_windows)[sorted_windows]
    is_repeat = np.zeros(len(sorted_windows), bool)
    is_repeat[sorted_windows] = sorted_owners > np.minimum.reduceat(
        sorted_owners, run_starts
    ).repeat(counts)
    return is_repeat


class _SuffixGroups:
    """Suffixes partitioned into ordered groups. Each group is a range of ``order``, identified by its start index."""

    def __init__(self, keys: np.ndarray):
        self.order = np.argsort(keys)
        run_starts, counts = find_runs(keys[self.order])
        self.place, self.of_suffix, self.size = (
            np.zeros(len(keys), np.int64) for _ in range(3)
        )
        self.place[self.order] = np.arange(len(keys))
        self.of_suffix[self.order] = run_starts.repeat(counts)
        self.size[run_starts] = counts
        self._is_leaving = np.zeros(len(keys), bool)

    def promote(self, suffixes: np.ndarray, n_children: np.ndarray) -> None:
        """Move suffixes into new groups directly after their old ones, in ascending order of child count."""
        keys = self.of_suffix[suffixes] << 32 | n_children
        key_order = keys.argsort()
        suffixes = suffixes[key_order]
        keys = keys[key_order]
        run_starts, counts = find_runs(keys >> 32)
        old_groups = keys[run_starts] >> 32
        self.size[old_groups] -= counts
        remaining_end = old_groups + self.size[old_groups]
        slots = concat_ranges(remaining_end, counts)

        self._is_leaving[suffixes] = True
        displaced = self.order[slots]
        free_slots = self.place[suffixes]
        displaced = displaced[~self._is_leaving[displaced]]
        free_slots = free_slots[free_slots < remaining_end.repeat(counts)]
        self._is_leaving[suffixes] = False
        self.order[free_slots], self.place[displaced] = displaced, free_slots
        self.order[slots], self.place[suffixes] = suffixes, slots

        run_starts, counts = find_runs(keys)
        self.of_suffix[suffixes] = slots[run_starts].repeat(counts)
        self.size[slots[run_starts]] = counts


def _build_lyndon_groups(
    symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Group suffixes by longest Lyndon prefix and find the next smaller suffix of each.

    Suffixes are first grouped by leading symbol, and groups are processed in descending order. Processed suffixes are
    removed from a linked list of positions, so at removal their neighbours are the previous and next smaller suffixes.
    Each one's prefix extends that of its previous smaller suffix, which is promoted above the rest of its group.
    """
    groups = _SuffixGroups(
        starts.repeat(ends - starts) * (int(symbols.max()) + 1) + symbols
    )
    prev_pos = np.arange(len(symbols)) - 1
    next_pos = np.arange(len(symbols)) + 1
    upper_bounds, lower_bounds = ends, starts + 1
    while (is_active := upper_bounds > lower_bounds).any():
        upper_bounds = upper_bounds[is_active]
        lower_bounds = lower_bounds[is_active]
        group_starts = groups.of_suffix[groups.order[upper_bounds - 1]]
        members = np.sort(
            groups.order[concat_ranges(group_starts, upper_bounds - group_starts)]
        )
        upper_bounds = group_starts

        # Members that are adjacent in the linked list are children of the same previous smaller suffix.
        is_boundary = np.ones(len(members) + 1, bool)
        is_boundary[1:-1] = prev_pos[members[1:]] != members[:-1]
        boundaries = is_boundary.nonzero()[0]
        parents = prev_pos[members[boundaries[:-1]]]
        successors = next_pos[members[boundaries[1:] - 1]]
        prev_pos[successors] = parents
        in_text = symbols[parents] != _END_SENTINEL
        next_pos[parents[in_text]] = successors[in_text]
        groups.promote(parents[in_text], (boundaries[1:] - boundaries[:-1])[in_text])
    next_pos[ends - 1] = len(symbols)
    return groups.of_suffix, next_pos


def _emit_groups(
    group_ids: np.ndarray,
    next_smaller: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> np.ndarray:
    """Sort each group's members by their next smaller suffix, since they share the prefix up to that position."""
    dependents = np.argsort(next_smaller)
    n_dependents = np.bincount(next_smaller)
    dependent_offsets = lengths_to_offsets(n_dependents)
    suffixes = np.zeros(len(group_ids), np.int64)
    free_slot = np.arange(len(group_ids))
    suffixes[starts] = ends - 1
    length_order = np.argsort(ends - starts)
    starts, lengths = starts[length_order], (ends - starts)[length_order]
    for rank, n_finished in enumerate(
        np.searchsorted(lengths, np.arange(lengths[-1]), "right").tolist()
    ):
        current = suffixes[starts[n_finished:] + rank]
        induced = dependents[
            concat_ranges(dependent_offsets[current], n_dependents[current])
        ]
        induced_groups = group_ids[induced]
        suffixes[free_slot[induced_groups]] = induced
        free_slot[induced_groups] += 1
    return suffixes
