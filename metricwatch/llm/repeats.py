"""Substring deduplication: co-locate identical windows in small shards and remove the repeats found in each.

A window's anchor is its minimizer: the substring of about half the window length with the smallest hash. Identical
windows have the same anchor, so sharding by anchor never misses a match, regardless of hash collisions. Consecutive
windows that share an anchor are shuffled together as one segment. Stages alternate between document blocks and
anchor buckets:

1. Blocks send their anchors, and buckets report which occur more than once. Text with a unique anchor is never sent.
2. Blocks send the deduplicated segments for those anchors. The segments of one anchor form a shard, which is
   searched with a suffix array or suffix automaton.
3. Blocks receive the spans that have an earlier occurrence and remove them.

A hot anchor, one that appears in many different contexts, would produce a skewed shard. Buckets detect hot anchors
from one-byte segment hash tags, and their windows are sharded individually by window hash instead.
"""

from collections.abc import Callable, Iterable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from metricwatch.llm.arrays import (
    SpanHasher,
    Stream,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    bytes_to_texts,
)
from metricwatch.llm.blocks import (
    MESSAGE_SCHEMA,
    DocumentBlocks,
    apply_per_bucket,
    pack_messages,
    unpack_messages,
)

CLEANED_SCHEMA = "doc_id bigint, n_units bigint, n_removed bigint, spans array<struct<start:bigint,end:bigint>>, kept binary"
_ANCHOR_TAG_SCHEMA = pa.schema({"anchor": pa.uint32(), "tag": pa.uint8()})
_SHARED_ANCHOR_SCHEMA = pa.schema({"anchor": pa.uint32(), "crowded": pa.uint8()})
_SEGMENT_SCHEMA = pa.schema(
    {
        "anchor": pa.uint32(),
        "owner": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "text": pa.large_binary(),
    }
)
_SPAN_SCHEMA = pa.schema({"start": pa.int64(), "length": pa.int64()})
_HOT_ANCHOR_TAGS = 64
_WINDOWS_PER_BATCH = 1 << 15


class Shards(NamedTuple):
    """Distinct segments, grouped by shard and ordered by first occurrence within each shard."""

    texts: pa.Array
    owners: np.ndarray
    shard_sizes: np.ndarray


class RepeatSearch(NamedTuple):
    """Configuration for what counts as a repeat and how shards are searched.

    ``find(shards, window)`` returns one flag per window of each segment, in order, set if the window occurs earlier
    in its shard. With ``within_documents``, any earlier position counts; otherwise the earlier occurrence must be in
    a document with a smaller id.
    """

    to_stream: Callable[[pa.ChunkedArray], Stream]
    window: int
    within_documents: bool
    find: Callable[[Shards, int], np.ndarray]


class _Segments(NamedTuple):
    starts: np.ndarray
    lengths: np.ndarray
    anchors: np.ndarray

    def take(self, selection: np.ndarray) -> "_Segments":
        return _Segments(*(values[selection] for values in self))

    @classmethod
    def joined(cls, parts: Iterable["_Segments"]) -> "_Segments":
        empty = [np.zeros(0, np.int64)] * len(cls._fields)
        return cls(*map(np.concatenate, zip(empty, *parts)))


def remove_repeats(blocks: DocumentBlocks, search: RepeatSearch) -> DataFrame:
    """Remove repeats, returning each document's total and removed unit counts, removed ``spans`` and ``kept`` bytes."""
    anchor_tags = blocks.map(
        partial(_send_anchor_tags, search, blocks.count), MESSAGE_SCHEMA
    )
    segments = blocks.receive(
        apply_per_bucket(anchor_tags, _report_shared_anchors),
        partial(_send_segments, search, blocks.count),
        MESSAGE_SCHEMA,
    )
    return blocks.receive(
        apply_per_bucket(segments, partial(_search_shards, search)),
        partial(_clean_block, search),
        CLEANED_SCHEMA,
    )


def get_owner_ids(docs: pa.Table) -> np.ndarray:
    """Return the ids used to rank documents, filling nulls with the maximum int64 so they sort last."""
    return docs["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()


def remove_spans(
    docs: pa.Table, stream: Stream, starts: np.ndarray, lengths: np.ndarray
) -> pa.Table:
    """Remove possibly overlapping spans from a block's stream and return rows matching ``CLEANED_SCHEMA``."""
    starts, lengths = _merge_spans(starts, lengths, stream.text_bounds)
    ends = starts + lengths
    text_indices = stream.text_at(starts)
    span_bounds = lengths_to_offsets(np.bincount(text_indices, minlength=len(docs)))
    boundaries = stream.byte_at(
        np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), stream.text_bounds[-1:]]
        )
    )
    is_kept = (np.arange(len(boundaries) - 1) % 2 == 0).repeat(np.diff(boundaries))
    kept_bounds = (
        stream.byte_at(stream.text_bounds)
        - lengths_to_offsets(np.diff(boundaries)[1::2])[span_bounds]
    )
    text_starts = stream.text_bounds[text_indices]
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_units": np.diff(stream.text_bounds),
            "n_removed": np.diff(lengths_to_offsets(lengths)[span_bounds]),
            "spans": pa.ListArray.from_arrays(span_bounds, spans),
            "kept": bytes_to_texts(stream.data[is_kept], kept_bounds).cast(pa.binary()),
        }
    )


def _send_anchor_tags(
    search: RepeatSearch, n_buckets: int, block: int, docs: pa.Table
) -> pa.Table:
    """Send each distinct (anchor, tag) pair once, or twice if it is duplicated within the block."""
    stream = search.to_stream(docs["text"])
    segments = _split_into_segments(stream, search.window, n_buckets)
    tags = _hash_spans(stream, segments.starts, segments.lengths).astype(np.uint8)
    entries = np.sort(segments.anchors.astype(np.uint64) << 8 | tags)
    run_starts, counts = find_runs(entries)
    entries = entries[run_starts].repeat(np.minimum(counts, 2))
    rows = pa.table(
        [(entries >> 8).astype(np.uint32), entries.astype(np.uint8)],
        schema=_ANCHOR_TAG_SCHEMA,
    )
    return pack_messages(rows, block, entries >> 40)


def _report_shared_anchors(bucket: int, parcels: pa.Table) -> pa.Table:
    rows, senders = unpack_messages(parcels, _ANCHOR_TAG_SCHEMA)
    anchors, tags = (column.to_numpy().astype(np.uint64) for column in rows.columns)
    entries = np.sort(anchors << 32 | tags << 24 | senders.astype(np.uint64))
    _, counts = find_runs(entries >> 32)
    entries = entries[(counts > 1).repeat(counts)]
    counts = counts[counts > 1]
    _, n_tags = find_runs(entries[find_runs(entries >> 24)[0]] >> 32)
    is_hot = (n_tags > _HOT_ANCHOR_TAGS).repeat(counts).astype(np.uint64)
    responses = np.sort(entries >> 32 << 32 | is_hot << 24 | entries & 0xFFFFFF)
    responses = responses[find_runs(responses)[0]]
    rows = pa.table(
        [(responses >> 32).astype(np.uint32), (responses >> 24).astype(np.uint8)],
        schema=_SHARED_ANCHOR_SCHEMA,
    )
    return pack_messages(rows, bucket, responses & 0xFFFFFF)


def _send_segments(
    search: RepeatSearch, n_buckets: int, block: int, docs: pa.Table, parcels: pa.Table
) -> pa.Table:
    """Send segments with shared anchors to their buckets.

    Spans already identified as duplicates within the block are sent without text, to be echoed back for removal.
    """
    stream = search.to_stream(docs["text"])
    owner_ids = get_owner_ids(docs)
    rows, buckets = unpack_messages(parcels, _SHARED_ANCHOR_SCHEMA)
    shared_anchors = buckets.astype(np.int64) << 32 | rows["anchor"].to_numpy()
    segments = _split_into_segments(stream, search.window, n_buckets)
    segments, duplicate_segments = _split_duplicate_segments(
        search,
        stream,
        owner_ids,
        segments.take(_is_in(segments.anchors, shared_anchors)),
    )

    is_hot = _is_in(segments.anchors, shared_anchors[rows["crowded"].to_numpy() > 0])
    starts = concat_ranges(
        segments.starts[is_hot], segments.lengths[is_hot] - search.window + 1
    )
    lengths = np.full(len(starts), search.window)
    windows = _Segments(
        starts,
        lengths,
        _hashes_to_anchors(_hash_spans(stream, starts, lengths), n_buckets),
    )
    windows, duplicate_windows = _split_duplicate_segments(
        search, stream, owner_ids, windows
    )

    outgoing = _Segments.joined([segments.take(~is_hot), windows])
    texts = list(_iter_segment_texts(stream, outgoing))
    starts, lengths = _merge_spans(
        *_Segments.joined([duplicate_segments, duplicate_windows])[:2],
        stream.text_bounds
    )
    outgoing = _Segments.joined(
        [outgoing, _Segments(starts, lengths, np.full(len(starts), block << 32))]
    )
    texts += [b""] * len(starts)
    columns = [
        outgoing.anchors.astype(np.uint32),
        owner_ids[stream.text_at(outgoing.starts)],
        outgoing.starts,
        outgoing.lengths,
        texts,
    ]
    return pack_messages(
        pa.table(columns, schema=_SEGMENT_SCHEMA), block, outgoing.anchors >> 32
    )


def _search_shards(search: RepeatSearch, bucket: int, parcels: pa.Table) -> pa.Table:
    rows, senders = unpack_messages(parcels, _SEGMENT_SCHEMA)
    anchors, owner_ids, starts, lengths = (
        column.to_numpy() for column in rows.columns[:4]
    )
    encoded = rows["text"].combine_chunks().dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_duplicate = codes == encoded.dictionary.index(b"").as_py()

    order = np.lexsort((starts, owner_ids, anchors))
    first_indices = order[np.unique(codes[order], return_index=True)[1]][codes]
    is_first = first_indices == np.arange(len(first_indices))
    is_duplicate |= (
        ~is_first if search.within_documents else owner_ids > owner_ids[first_indices]
    )

    # Skip single-segment shards, which cannot contain a repeated window.
    distinct = order[(is_first & ~is_duplicate)[order]]
    _, sizes = find_runs(anchors[distinct])
    distinct = distinct[(sizes > 1).repeat(sizes)]
    shards = Shards(
        encoded.dictionary.take(codes[distinct]), owner_ids[distinct], sizes[sizes > 1]
    )
    is_repeat = search.find(shards, search.window)

    n_windows = lengths - search.window + 1
    result_offsets = np.full(len(first_indices), -1)
    result_offsets[distinct] = lengths_to_offsets(n_windows[distinct])[:-1]
    candidates = (~is_duplicate & (result_offsets[first_indices] >= 0)).nonzero()[0]
    is_match = is_repeat[
        concat_ranges(result_offsets[first_indices[candidates]], n_windows[candidates])
    ]
    positions = senders.astype(np.int64) << 36 | starts
    positions, lengths = _merge_spans(
        np.concatenate(
            [
                positions[is_duplicate],
                concat_ranges(positions[candidates], n_windows[candidates])[is_match],
            ]
        ),
        np.concatenate([lengths[is_duplicate], np.full(is_match.sum(), search.window)]),
    )
    return pack_messages(
        pa.table([positions & (1 << 36) - 1, lengths], schema=_SPAN_SCHEMA),
        bucket,
        positions >> 36,
    )


def _clean_block(
    search: RepeatSearch, _block: int, docs: pa.Table, parcels: pa.Table
) -> pa.Table:
    spans, _ = unpack_messages(parcels, _SPAN_SCHEMA)
    return remove_spans(
        docs,
        search.to_stream(docs["text"]),
        spans["start"].to_numpy(),
        spans["length"].to_numpy(),
    )


def _split_into_segments(stream: Stream, window_size: int, n_buckets: int) -> _Segments:
    """Group windows into segments by their leftmost anchor, excluding windows that cross a text boundary."""
    anchor_length = (window_size + 1) // 2
    hasher = SpanHasher()
    parts = []
    bounds = stream.text_bounds
    split_points = np.concatenate(
        [bounds, np.maximum(bounds[:-1], bounds[1:] - window_size + 1)]
    )
    n_windows = bounds[-1] - window_size + 1
    for batch_start in range(0, n_windows, _WINDOWS_PER_BATCH):
        batch_size = min(_WINDOWS_PER_BATCH, n_windows - batch_start)
        offsets = stream.byte_at(
            np.arange(batch_start, batch_start + batch_size + window_size)
        )
        hashes = hasher(stream.data, offsets[:-anchor_length], offsets[anchor_length:])
        min_hashes = _sliding_minimum(hashes, window_size - anchor_length + 1)
        is_boundary = np.ones(batch_size + 1, bool)
        is_boundary[1:-1] = (min_hashes[1:] != min_hashes[:-1]) | (
            min_hashes[:-1] == hashes[: batch_size - 1]
        )
        is_boundary[
            split_points[
                (split_points > batch_start) & (split_points < batch_start + batch_size)
            ]
            - batch_start
        ] = True
        boundaries = is_boundary.nonzero()[0]
        part = _Segments(
            boundaries[:-1] + batch_start,
            np.diff(boundaries) + window_size - 1,
            _hashes_to_anchors(min_hashes[boundaries[:-1]], n_buckets),
        )
        parts.append(
            part.take(
                part.starts + part.lengths <= bounds[stream.text_at(part.starts) + 1]
            )
        )
    return _Segments.joined(parts)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _hashes_to_anchors(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Convert hashes to anchor keys, with the bucket in the high bits and a 32-bit anchor id in the low bits.

    32 bits per bucket are enough because the bucket count scales with the corpus.
    """
    return ((hashes >> 32) % n_buckets << 32 | hashes & 0xFFFFFFFF).astype(np.int64)


def _hash_spans(stream: Stream, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash spans in batches by stream position. ``starts`` must be in ascending order."""
    hasher = SpanHasher()
    hashes = np.zeros(len(starts), np.uint64)
    byte_starts = stream.byte_at(starts)
    byte_ends = stream.byte_at(starts + lengths)
    for batch_start, batch_size in zip(*find_runs(starts // _WINDOWS_PER_BATCH)):
        batch = slice(batch_start, batch_start + batch_size)
        hashes[batch] = hasher(stream.data, byte_starts[batch], byte_ends[batch])
    return hashes


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(values, pa.array(value_set)).to_numpy(zero_copy_only=False)


def _iter_segment_texts(stream: Stream, segments: _Segments) -> Iterable[bytes]:
    data = stream.data.tobytes()
    starts = stream.byte_at(segments.starts)
    ends = stream.byte_at(segments.starts + segments.lengths)
    return (data[start:end] for start, end in zip(memoryview(starts), memoryview(ends)))


def _split_duplicate_segments(
    search: RepeatSearch, stream: Stream, owner_ids: np.ndarray, segments: _Segments
) -> tuple[_Segments, _Segments]:
    """Split a block's segments into first occurrences and later duplicates, comparing by content."""
    seen = {}
    first_indices = np.fromiter(
        (
            seen.setdefault(text, i)
            for i, text in enumerate(_iter_segment_texts(stream, segments))
        ),
        np.int64,
    )
    ranks = (
        segments.starts
        if search.within_documents
        else owner_ids[stream.text_at(segments.starts)]
    )
    is_duplicate = ranks > ranks[first_indices]
    return segments.take(~is_duplicate), segments.take(is_duplicate)


def _merge_spans(
    starts: np.ndarray, lengths: np.ndarray, text_bounds: np.ndarray | None = None
):
    """Merge overlapping spans. If ``text_bounds`` is given, also merge adjacent spans within the same text."""
    order = np.argsort(starts)
    starts, max_ends = starts[order], np.maximum.accumulate((starts + lengths)[order])
    is_boundary = np.ones(len(starts) + 1, bool)
    merge_adjacent = text_bounds is not None and ~_is_in(starts[1:], text_bounds)
    is_boundary[1:-1] = starts[1:] >= max_ends[:-1] + merge_adjacent
    boundaries = is_boundary.nonzero()[0]
    return (
        starts[boundaries[:-1]],
        max_ends[boundaries[1:] - 1] - starts[boundaries[:-1]],
    )
