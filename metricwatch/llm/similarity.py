"""Near-duplicate similarity settings, and Arrow batch functions for signatures, shingling and pair verification."""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from metricwatch.llm.arrays import (
    Stream,
    mix64,
    portions,
    concat_ranges,
    release_memory_after,
    find_runs,
    bytes_to_texts,
)
from metricwatch.llm.blocks import pack_messages, unpack_messages
from metricwatch.llm.probminhash import (
    TEXTS_PER_BATCH,
    Shingles,
    probability_jaccard,
    compute_signatures,
)

SKETCH_BITS = 4
SHINGLES_AT_ONCE = 1 << 19
_BATCH_BYTES = 1 << 18
_NODE_COLUMNS = ["node", "root", "weight"]
_SHINGLE_COUNT_SCHEMA = pa.schema(
    dict.fromkeys([*_NODE_COLUMNS, "shingle", "n_holders"], pa.int64())
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH banding parameters for near-duplicate detection.

    A pair with similarity s shares a bucket with probability 1 - (1 - s ** rows) ** bands, so a lower threshold
    needs fewer rows per band.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    rows: int = 6

    @property
    def n_registers(self) -> int:
        """The length of a signature."""
        return self.bands * self.rows

    @property
    def lower_limit(self) -> float:
        """The threshold minus a small tolerance, so rounding does not drop pairs exactly at the threshold."""
        return self.threshold - 1e-9


def _iter_text_chunks(texts: pa.Array) -> Iterator[tuple[slice, Stream]]:
    weights = pc.binary_length(texts).to_numpy() + _BATCH_BYTES // TEXTS_PER_BATCH
    for chunk in portions(weights, _BATCH_BYTES):
        yield chunk, Stream.of_words(pc.utf8_lower(texts[chunk]))


@release_memory_after
def compute_text_signatures(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each ``key``, compute a normalized text digest, an LSH bucket per band and a sketch of the registers' low bits."""
    salts = mix64(np.arange(1, similarity.n_registers + 1, dtype=np.uint64))
    for batch in batches:
        for chunk, words in _iter_text_chunks(batch["text"]):
            registers = mix64(
                compute_signatures(
                    Shingles.of(words, similarity.shingle_words), similarity.n_registers
                )
                ^ salts
            )
            buckets = registers.reshape(-1, similarity.bands, similarity.rows).sum(
                axis=2
            )
            low_bytes = np.pad(
                registers.astype(np.uint8), ((0, 0), (0, -similarity.n_registers % 64))
            )
            sketch = np.hstack(
                [
                    np.packbits(low_bytes >> bit & 1, axis=1)
                    for bit in range(SKETCH_BITS)
                ]
            )
            normalized = bytes_to_texts(
                words.data, words.byte_at(words.text_bounds)
            ).to_pylist()
            digests = [hashlib.sha256(text).digest()[:16] for text in normalized]
            columns = [
                batch["key"][chunk],
                digests,
                _matrix_to_long_arrays(buckets),
                _matrix_to_long_arrays(sketch),
            ]
            yield pa.record_batch(columns, ["key", "digest", "buckets", "sketch"])


@release_memory_after
def extract_shingles(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` with its distinct ``shingles`` and their ``weights``."""
    for batch in batches:
        for chunk, words in _iter_text_chunks(batch["text"]):
            hashes, weights, offsets = Shingles.of(words, similarity.shingle_words)
            rows = batch[chunk].drop_columns("text")
            rows = rows.append_column(
                "shingles", pa.ListArray.from_arrays(offsets, hashes.view(np.int64))
            )
            yield rows.append_column(
                "weights", pa.ListArray.from_arrays(offsets, weights)
            )


@release_memory_after
def emit_shingle_counts(
    few: int, n_receivers: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit partial document frequencies as messages, partitioned by shingle hash across ``n_receivers``.

    A shingle found in more than ``few`` texts of a chunk is pre-aggregated into one entry. Others get one per text.
    """
    for batch in batches:
        lengths = batch["shingles"].value_lengths().to_numpy()
        for chunk in portions(lengths, SHINGLES_AT_ONCE):
            shingles, weights = (
                batch[name][chunk].flatten().to_numpy()
                for name in ("shingles", "weights")
            )
            order = shingles.argsort()
            starts, counts = find_runs(shingles[order])
            n_rows = np.where(counts > few, 1, counts)
            indices = order[concat_ranges(starts, n_rows)]
            nodes = batch.select(["node", "root"]).take(
                np.arange(chunk.start, chunk.stop).repeat(lengths[chunk])[indices]
            )
            columns = [
                *nodes.columns,
                weights[indices],
                shingles[indices],
                (counts // n_rows).repeat(n_rows),
            ]
            yield from pack_messages(
                pa.table(columns, schema=_SHINGLE_COUNT_SCHEMA),
                0,
                shingles[indices] % n_receivers,
            ).to_batches()


def count_singleton_shingles(_receiver: int, parcels: pa.Table) -> pa.Table:
    """Unpack a partition's entries, aggregating shingles unique to one text into ``n_rare`` with a null ``shingle``."""
    entries = unpack_messages(parcels, _SHINGLE_COUNT_SCHEMA)[0]
    _, inverse, counts = np.unique(
        entries["shingle"].to_numpy(), return_inverse=True, return_counts=True
    )
    is_singleton = (counts[inverse] == 1) & (entries["n_holders"].to_numpy() == 1)
    singletons = (
        entries.filter(is_singleton)
        .group_by(_NODE_COLUMNS, use_threads=False)
        .aggregate([([], "count_all")])
    )
    singletons = singletons.select([*_NODE_COLUMNS, "count_all"]).rename_columns(
        [*_NODE_COLUMNS, "n_rare"]
    )
    return pa.concat_tables(
        [entries.filter(~is_singleton), singletons], promote_options="default"
    )


def _matrix_to_long_arrays(matrix: np.ndarray) -> pa.Array:
    longs = matrix.view(np.int64)
    return pa.ListArray.from_arrays(
        np.arange(len(longs) + 1) * longs.shape[1], longs.ravel()
    )


@release_memory_after
def verify_cells(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges spanning the similar pairs in rows of ``cell``, ``node``, ``text`` and ``partners``, sorted by cell."""
    rows = (row for batch in batches for row in batch.to_pylist())
    texts, pairs, n_chars = {}, [], 0
    for _, cell_rows in groupby(rows, itemgetter("cell")):
        for row in cell_rows:
            texts[row["node"]] = row["text"]
            pairs += [(row["node"], candidate) for candidate in row["partners"]]
            n_chars += len(row["text"]) + 1
        if n_chars >= _BATCH_BYTES:
            yield _find_spanning_edges(texts, pairs, similarity)
            texts, pairs, n_chars = {}, [], 0
    if texts:
        yield _find_spanning_edges(texts, pairs, similarity)


def _find_spanning_edges(
    texts: dict[int, str], pairs: list[tuple[int, int]], similarity: SimilarityConfig
) -> pa.RecordBatch:
    """Check the exact similarity of pairs not yet connected, and link each node to the smallest in its component."""
    weighted_shingles = []
    for chunk, words in _iter_text_chunks(pa.array(texts.values(), pa.large_string())):
        weighted_shingles += map(
            Shingles.of(words, similarity.shingle_words).of_text,
            range(chunk.stop - chunk.start),
        )
    shingles = dict(zip(texts, weighted_shingles))
    parents = {}

    def find_root(node: int) -> int:
        while (parent := parents.get(node, node)) != node:
            parents[node] = node = parents.get(parent, parent)
        return node

    for left, right in pairs:
        min_root, max_root = sorted((find_root(left), find_root(right)))
        if (
            min_root != max_root
            and probability_jaccard(shingles[left], shingles[right])
            > similarity.lower_limit
        ):
            parents[max_root] = min_root
    nodes = list(parents)
    return pa.record_batch(
        [pa.array(nodes, pa.int64()), pa.array(map(find_root, nodes), pa.int64())],
        ["node", "partner"],
    )
