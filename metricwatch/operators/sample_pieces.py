"""Executor-side helpers for ``deduplicate_samples`` that pack scraped samples into chunks in bounded memory.

The module is pickled by value with the tasks, so executors need only NumPy and Arrow.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_KEYS = ("series_id", "hour", "variant")
ARRAY_COLUMNS = ("at", "delay", "value")
BATCH_ROWS = 1 << 19


def _pieces(
    sample_batches: list[pa.RecordBatch],
    descriptions: list[pa.Array],
    variants: np.ndarray,
) -> list[pa.RecordBatch]:
    distinct_samples = (
        pa.Table.from_batches(sample_batches)
        .group_by([*CHUNK_KEYS, *ARRAY_COLUMNS], use_threads=False)
        .aggregate([])
    )
    chunks = distinct_samples.group_by(list(CHUNK_KEYS), use_threads=False).aggregate(
        [(name, "list") for name in ARRAY_COLUMNS]
    )
    description = pa.concat_arrays(descriptions).take(
        pc.index_in(chunks["variant"], pa.array(variants))
    )
    columns = {name: chunks[name] for name in CHUNK_KEYS} | {
        name: chunks[f"{name}_list"] for name in ARRAY_COLUMNS
    }
    return pa.table(columns | {"description": description}).to_batches(1_000)


def pack_samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each buffer of samples and pack it into ``ARRAY_COLUMNS`` by ``CHUNK_KEYS``, with the variant's ``description``."""
    buffer = []
    descriptions = []
    seen_variants = np.empty(0, np.int64)
    for batch in batches:
        batch_variants, first_indices = np.unique(
            batch["variant"].to_numpy(), return_index=True
        )
        is_new = ~np.isin(batch_variants, seen_variants, assume_unique=True)
        seen_variants = np.append(seen_variants, batch_variants[is_new])
        descriptions.append(batch["description"].take(first_indices[is_new]))
        # Copy the columns, since a view would keep the whole batch, including its labels, in memory.
        buffer.append(
            batch.select([*CHUNK_KEYS, *ARRAY_COLUMNS]).take(np.arange(len(batch)))
        )
        if sum(map(len, buffer)) >= BATCH_ROWS:
            yield from _pieces(buffer, descriptions, seen_variants)
            buffer = []
            descriptions = []
            seen_variants = seen_variants[:0]
    if buffer:
        yield from _pieces(buffer, descriptions, seen_variants)
