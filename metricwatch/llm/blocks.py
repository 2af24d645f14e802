"""Batched lookups of many small keys per document, without shuffling one row per key.

Documents are hash-partitioned into blocks of bounded size, compressed and shuffled once. Each block sends its distinct
keys to hash buckets, and the responses are cogrouped with the block. All data from one block to one bucket is packed
into a single compressed row, called a message. Even a hot key that makes up a third of the corpus costs only one
entry per block.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricwatch.llm.arrays import (
    texts_to_bytes,
    lengths_to_offsets,
    find_runs,
    bytes_to_texts,
)
from metricwatch.llm.corpus import or_empty

MESSAGE_SCHEMA = "receiver int, sender int, buffers array<binary>"
_MESSAGE_ARROW_SCHEMA = pa.schema(
    {"receiver": pa.int32(), "sender": pa.int32(), "buffers": pa.list_(pa.binary())}
)
_ROW_BYTES = 64
_MIN_BLOCK_BYTES = 256 << 10
# Tasks pack block and bucket ids into 24 bits. A corpus that would exceed this limit uses larger blocks.
_MAX_BLOCKS = 1 << 24


class DocumentBlocks:
    """Documents (``doc_id`` and ``text``) partitioned into ``count`` blocks of about ``block_bytes`` of text.

    Rows are assigned by a hash of id and text, and each block is sorted by id (nulls last), then text. Blocks are
    therefore deterministic across passes and retries, and duplicate or null ids do not cause skew. With
    ``partition_by_id``, rows with the same id go to the same block instead. Null texts are treated as empty.
    """

    def __init__(
        self, docs: DataFrame, block_bytes: int, partition_by_id: bool = False
    ):
        texts = docs.select(
            F.col("doc_id").cast("long"), or_empty("text").cast("binary").alias("text")
        )
        self.n_bytes = texts.agg(F.sum(F.length("text") + _ROW_BYTES)).first()[0] or 0
        parallelism = min(
            docs.sparkSession.sparkContext.defaultParallelism,
            self.n_bytes // _MIN_BLOCK_BYTES,
        )
        self.count = min(
            _MAX_BLOCKS, max(1, parallelism, math.ceil(self.n_bytes / block_bytes))
        )
        row_hash = (
            F.xxhash64("doc_id") if partition_by_id else F.xxhash64("doc_id", "text")
        )
        blocks = texts.withColumn(
            "block", F.pmod(row_hash, F.lit(self.count)).cast("int")
        )
        self._groups = blocks.mapInArrow(
            lambda batches: map(_compress_docs, batches), blocks.schema
        ).groupBy("block")

    def map(self, func: Callable[[int, pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply ``func(block_id, docs)`` to each block."""
        return self._groups.applyInArrow(
            lambda key, docs: func(key[0].as_py(), _decompress_docs(docs)), schema
        )

    def receive(
        self,
        messages: DataFrame,
        func: Callable[[int, pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup each block with its messages and apply ``func(block_id, docs, messages)``."""
        cogrouped = self._groups.cogroup(messages.groupBy("receiver"))
        return cogrouped.applyInArrow(
            lambda key, docs, msgs: func(key[0].as_py(), _decompress_docs(docs), msgs),
            schema,
        )


def apply_per_bucket(
    messages: DataFrame,
    func: Callable[[int, pa.Table], pa.Table],
    schema: str = MESSAGE_SCHEMA,
) -> DataFrame:
    """Apply ``func(bucket_id, messages)`` to each bucket that received messages."""
    return messages.groupBy("receiver").applyInArrow(
        lambda key, msgs: func(key[0].as_py(), msgs), schema
    )


def pack_messages(rows: pa.Table, sender: int, receivers: np.ndarray) -> pa.Table:
    """Serialize integer and binary columns into one compressed message per receiver, preserving row order."""
    order = np.argsort(receivers, kind="stable")
    rows = rows.take(order)
    receivers = receivers[order]
    starts, _ = find_runs(receivers)
    bounds = np.append(starts, len(receivers))
    parts = []
    for column in rows.columns:
        if pa.types.is_integer(column.type):
            parts.append((column.to_numpy(), bounds))
        else:
            data, offsets = texts_to_bytes(column)
            parts += [
                (np.diff(offsets).astype(np.int32), bounds),
                (data, offsets[bounds]),
            ]
    compress = zstandard.ZstdCompressor(level=1).compress
    buffers = [
        [
            compress(_byte_shuffle(values[splits[i] : splits[i + 1]]))
            for values, splits in parts
        ]
        for i in range(len(starts))
    ]
    return pa.table(
        [receivers[starts], np.full(len(starts), sender), buffers],
        schema=_MESSAGE_ARROW_SCHEMA,
    )


def unpack_messages(
    messages: pa.Table, schema: pa.Schema
) -> tuple[pa.Table, np.ndarray]:
    """Deserialize messages, returning the rows and the sender of each row."""
    decompress = zstandard.ZstdDecompressor().decompress
    packed = messages["buffers"].to_pylist()
    parts = (
        [decompress(buffers[i]) for buffers in packed] for i in range(2 * len(schema))
    )
    columns, counts = [], []
    for field in schema:
        dtype = np.dtype(
            str(field.type) if pa.types.is_integer(field.type) else np.int32
        )
        byte_planes = [
            np.frombuffer(part, np.uint8).reshape(dtype.itemsize, -1)
            for part in next(parts)
        ]
        counts = [plane.shape[1] for plane in byte_planes]
        values = np.frombuffer(
            b"".join(plane.T.tobytes() for plane in byte_planes), dtype
        )
        if not pa.types.is_integer(field.type):
            values = bytes_to_texts(
                np.frombuffer(b"".join(next(parts)), np.uint8),
                lengths_to_offsets(values),
            )
        columns.append(values)
    return pa.table(columns, schema=schema), messages["sender"].to_numpy().repeat(
        counts
    )


def _byte_shuffle(values: np.ndarray) -> bytes:
    """Group bytes by their position within each value, which compresses far better than the interleaved layout."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _compress_docs(docs: pa.RecordBatch) -> pa.RecordBatch:
    compress = zstandard.ZstdCompressor(level=1).compress
    return docs.set_column(
        1,
        "text",
        pa.array((compress(text.as_buffer()) for text in docs["text"]), pa.binary()),
    )


def _decompress_docs(docs: pa.Table) -> pa.Table:
    decompress = zstandard.ZstdDecompressor().decompress
    texts = pa.array(
        (decompress(text.as_buffer()) for text in docs["text"]), pa.large_binary()
    )
    return pa.table({"doc_id": docs["doc_id"], "text": texts}).sort_by(
        [("doc_id", "ascending"), ("text", "ascending")]
    )
