"""SentencePiece encoding and decoding of whole documents, matching the library's output.

Each distinct word in the corpus is segmented once by the relational lattice. Document blocks request piece ids for
their distinct words from hash buckets and assemble the responses, which avoids both shuffling one row per word and
broadcasting a word list.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricwatch.llm.arrays import (
    SpanHasher,
    texts_to_bytes,
    lengths_to_offsets,
    portions,
    bytes_to_texts,
)
from metricwatch.llm.blocks import (
    MESSAGE_SCHEMA,
    DocumentBlocks,
    apply_per_bucket,
    pack_messages,
    unpack_messages,
)
from metricwatch.llm.piece_lattice import segment_words
from metricwatch.llm.piece_model import PieceModel

# Longer words (e.g. a page of one repeated letter) would create huge lattices, so they fall back to the
# SentencePiece library, which is equally exact.
MAX_LATTICE_WORD_LENGTH = 255
_ENCODED_SCHEMA = "doc_id bigint, ids array<int>, n_tokens bigint, round_trips boolean"
_REQUEST_SCHEMA = pa.schema({"word": pa.large_binary()})
_RESPONSE_SCHEMA = pa.schema({"ids": pa.large_binary()})
_BUCKET_WORD_SORT_KEYS = [("bucket", "ascending"), ("word", "ascending")]
_BATCH_BYTES = 1 << 20
_LATTICE_TASKS_PER_BLOCK = 4
# Lattice tasks stream and spill, so past this cap each task simply processes more words.
_MAX_LATTICE_TASKS = 1 << 18


def encode_documents(
    docs: DataFrame, model: PieceModel, block_bytes: int = 16 << 20
) -> DataFrame:
    """Tokenize each input row, returning ``doc_id``, piece ``ids``, ``n_tokens`` and ``round_trips``.

    ``round_trips`` is true if decoding reproduces the text. It is false when the model's normalizer or vocabulary is
    lossy, e.g. for text containing the whitespace meta symbol. Null text is treated as empty and yields no ids, and
    invalid UTF-8 is replaced before encoding. Duplicate rows and rows with a null id are encoded normally. Other
    columns are ignored, and empty input returns no rows. Each task holds one block of about ``block_bytes`` in
    memory, or a single text if it is larger.
    """
    blocks = DocumentBlocks(
        docs.select("doc_id", F.make_valid_utf8("text").alias("text")), block_bytes
    )
    requests = blocks.map(
        partial(_request_piece_ids, model, blocks.count), MESSAGE_SCHEMA
    )
    words = apply_per_bucket(requests, _assign_word_ids, "word_id bigint, word string")
    n_tasks = min(_MAX_LATTICE_TASKS, _LATTICE_TASKS_PER_BLOCK * blocks.count)
    segmented = segment_words(words.repartition(n_tasks, "word_id"), model)
    by_bucket = segmented.withColumn(
        "bucket", F.shiftright("word_id", 32).cast("int")
    ).groupBy("bucket")
    cogrouped = requests.groupBy("receiver").cogroup(by_bucket)
    id_type = model.id_type
    responses = cogrouped.applyInArrow(
        lambda key, messages, pieces: _send_piece_ids(
            id_type, key[0].as_py(), messages, pieces
        ),
        MESSAGE_SCHEMA,
    )
    return blocks.receive(
        responses, partial(_assemble_encoded_docs, model, blocks.count), _ENCODED_SCHEMA
    )


def decode_documents(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode the ``ids`` column into ``text``, passing other columns through.

    A null array decodes to null. Null and out-of-vocabulary ids decode to the unknown piece, and each invalid UTF-8
    byte decodes to the replacement character.
    """

    def decode(ids: pa.Array) -> pa.Array:
        return model.decode(ids)

    return encoded.withColumn("text", F.arrow_udf(decode, "string")("ids"))


class _BlockWords:
    """A block's dictionary-encoded words, with a hash bucket for each word short enough for the lattice."""

    def __init__(self, model: PieceModel, n_buckets: int, texts: pa.Array):
        self.portions = list(portions(pc.binary_length(texts).to_numpy(), _BATCH_BYTES))
        word_batches = (
            model.split_words(model.normalize(texts[batch])) for batch in self.portions
        )
        encoded, self.text_bounds = zip(
            *((words.dictionary_encode(), bounds) for words, bounds in word_batches)
        )
        encoded = pa.chunked_array(encoded).unify_dictionaries().chunks
        self.distinct = encoded[0].dictionary
        self.numbers = [words.indices for words in encoded]

        data, offsets = texts_to_bytes(self.distinct)
        is_long = np.diff(offsets) > MAX_LATTICE_WORD_LENGTH
        hasher = SpanHasher()
        hashes = np.zeros(len(is_long), np.uint64)
        for batch in portions(np.diff(offsets), _BATCH_BYTES):
            hashes[batch] = hasher(data, offsets[:-1][batch], offsets[1:][batch])
        buckets = (hashes % n_buckets).astype(np.int32)
        # Sorting the words improves compression of both requests and responses.
        order = pc.sort_indices(
            pa.table({"bucket": buckets, "word": self.distinct}), _BUCKET_WORD_SORT_KEYS
        ).to_numpy()
        self.asked = order[~is_long[order]].astype(np.int64)
        self.long = is_long.nonzero()[0]
        self.buckets = buckets[self.asked]


def _request_piece_ids(
    model: PieceModel, n_buckets: int, block: int, docs: pa.Table
) -> pa.Table:
    words = _BlockWords(model, n_buckets, docs["text"].combine_chunks())
    return pack_messages(
        pa.table([words.distinct.take(words.asked)], schema=_REQUEST_SCHEMA),
        block,
        words.buckets,
    )


def _unpack_requested_words(parcels: pa.Table) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return a bucket's dictionary-encoded words and their senders. Indices are deterministic across task retries."""
    rows, senders = unpack_messages(parcels.sort_by("sender"), _REQUEST_SCHEMA)
    return rows["word"].combine_chunks().dictionary_encode(), senders


def _assign_word_ids(bucket: int, parcels: pa.Table) -> pa.Table:
    distinct = _unpack_requested_words(parcels)[0].dictionary
    return pa.table(
        {
            "word_id": (bucket << 32) + np.arange(len(distinct)),
            "word": distinct.cast(pa.string()),
        }
    )


def _send_piece_ids(
    id_type: np.dtype, bucket: int, parcels: pa.Table, segmented: pa.Table
) -> pa.Table:
    words, senders = _unpack_requested_words(parcels)
    ids = segmented.sort_by("word_id")["ids"].combine_chunks()
    flat_ids = ids.flatten().to_numpy().astype(id_type)
    bounds = lengths_to_offsets(ids.value_lengths().to_numpy())
    serialized_ids = bytes_to_texts(flat_ids.view(np.uint8), bounds * id_type.itemsize)
    return pack_messages(
        pa.table([serialized_ids.take(words.indices)], schema=_RESPONSE_SCHEMA),
        bucket,
        senders,
    )


def _assemble_encoded_docs(
    model: PieceModel, n_buckets: int, _block: int, docs: pa.Table, parcels: pa.Table
) -> pa.Table:
    texts = docs["text"].combine_chunks()
    words = _BlockWords(model, n_buckets, texts)
    data, offsets = texts_to_bytes(
        unpack_messages(parcels.sort_by("sender"), _RESPONSE_SCHEMA)[0]["ids"]
    )
    lattice_ids = pa.ListArray.from_arrays(
        offsets // model.id_type.itemsize, data.view(model.id_type).astype(np.int32)
    )
    fallback_ids = pa.array(
        model.segment_directly(words.distinct.take(words.long).to_pylist()),
        lattice_ids.type,
    )
    ids_by_word = pa.concat_arrays([lattice_ids, fallback_ids]).take(
        np.argsort(np.concatenate([words.asked, words.long]))
    )
    results = []
    for batch, word_indices, text_bounds in zip(
        words.portions, words.numbers, words.text_bounds
    ):
        ids = _concat_piece_ids(
            ids_by_word.take(word_indices), text_bounds, model.unknown_id
        )
        round_trips = pc.equal(model.decode(ids).cast(pa.large_binary()), texts[batch])
        columns = [
            docs["doc_id"][batch],
            ids,
            ids.value_lengths().cast(pa.int64()),
            round_trips,
        ]
        results.append(pa.table(columns, ["doc_id", "ids", "n_tokens", "round_trips"]))
    return pa.concat_tables(results)


def _concat_piece_ids(
    ids_by_word: pa.ListArray, text_bounds: np.ndarray, unknown_id: int
) -> pa.ListArray:
    """Concatenate the piece ids of each text's words, collapsing consecutive unknown pieces into one."""
    flat_ids = ids_by_word.flatten().to_numpy()
    bounds = ids_by_word.offsets.to_numpy()[text_bounds]
    unknown_indices = (flat_ids == unknown_id).nonzero()[0]
    drop_indices = np.setdiff1d(
        unknown_indices[1:][np.diff(unknown_indices) == 1], bounds
    )
    return pa.ListArray.from_arrays(
        bounds - np.searchsorted(drop_indices, bounds),
        np.delete(flat_ids, drop_indices),
    )
