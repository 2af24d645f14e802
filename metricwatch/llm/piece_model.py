"""Parse a SentencePiece model file into a piece table, with pre- and post-processing for segmentation.

The model's whitespace meta symbol is represented as a plain space, both in pieces and in normalized texts.
"""

import os
import struct
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from metricwatch.llm.arrays import texts_to_bytes, lengths_to_offsets, bytes_to_texts

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
PIECE_TABLE_SCHEMA = "piece string, id int, score double, rank int, first_parts array<int>, last_parts array<int>"
_NO_MERGE_RANK = (1 << 23) - 1
_META_SPACE = "▁"
# Protobuf values from the model file format: piece types, model types, and an identity normalizer.
_NORMAL, _UNKNOWN, _CONTROL, _USER_DEFINED, _UNUSED, _BYTE = range(1, 7)
_UNIGRAM, _BPE = 1, 2
_NO_NORMALIZER = b"\x1a\x06\x12\x00\x18\x00\x20\x00"
# Which of the four bytes around a split point a piece may cover: the middle two, one more on either side, or all.
_CONTEXT_MASKS = np.array([0x00FFFF00, 0x00FFFFFF, 0xFFFFFF00, 0xFFFFFFFF], np.uint32)
_NEVER_SPANNED, _MAYBE_SPANNED, _SPANNED = range(3)
_UTF8_CONTINUATION_PAIRS = slice(0x8000, 0xC000)
_SLOT_BITS = 21
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), 0xFFFD)


class PieceModel:
    """A unigram or BPE model, with optional byte fallback. User-defined and unused pieces are not supported."""

    def __init__(self, serialized: bytes):
        fields = list(_fields(serialized))
        trainer, normalizer = (
            dict(_fields(b"".join(v for n, v in fields if n == field_number)))
            for field_number in (2, 3)
        )
        entries = [
            dict(_fields(value)) for field_number, value in fields if field_number == 1
        ]
        self._serialized = serialized
        self._pieces = [
            entry[1].decode().replace(_META_SPACE, " ") for entry in entries
        ]
        self._scores = np.array(
            [struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries]
        )
        self._types = np.array([entry.get(3, _NORMAL) for entry in entries], np.uint8)
        self._is_bpe = trainer.get(3, _UNIGRAM) == _BPE
        self._adds_space = bool(normalizer.get(3, True))
        self._trims_spaces = bool(normalizer.get(4, True))
        self._rewrites = bool(normalizer.get(2))
        if (
            trainer.get(3, _UNIGRAM) not in (_UNIGRAM, _BPE)
            or trainer.get(24)
            or not normalizer.get(5, True)
        ):
            raise ValueError(
                "only unigram and BPE models that mark the space before a word are supported"
            )
        if np.isin(self._types, (_USER_DEFINED, _UNUSED)).any():
            raise ValueError(
                "models with user-defined or unused pieces are not supported"
            )

        self.id_type = np.min_scalar_type(len(entries))
        self.unknown_id = int((self._types == _UNKNOWN).argmax())
        id_by_byte = {
            int(self._pieces[piece_id][3:5], 16): piece_id
            for piece_id in self._ids_of(_BYTE)
        }
        self.byte_ids = [id_by_byte[byte] for byte in range(256)] if id_by_byte else []
        surfaces = [
            piece.encode() if piece_type == _NORMAL else b""
            for piece, piece_type in zip(self._pieces, self._types)
        ]
        surfaces[self.unknown_id] = trainer.get(44, " ⁇ ".encode())
        for byte, piece_id in id_by_byte.items():
            surfaces[piece_id] = bytes([byte])
        self._surfaces = pa.array(surfaces, pa.large_binary())

        self._pairs, self._contexts = _build_split_tables(
            self._surfaces.filter(self._types == _NORMAL)
        )

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Load a local model file, defaulting to ``DEFAULT_MODEL_FILE`` in ``$TOKENIZER_DIR``."""
        return cls(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_MODEL_FILE
            ).read_bytes()
        )

    @property
    def unknown_score(self) -> float:
        """The score that an out-of-vocabulary character adds to a path."""
        return (
            0.0
            if self._is_bpe
            else float(self._scores[self._types == _NORMAL].min()) - 10
        )

    def piece_rows(self) -> list[tuple]:
        """Return the piece table as rows matching ``PIECE_TABLE_SCHEMA``.

        A unigram piece's score is its log probability. A BPE piece scores 0 and instead carries the rank of the merge
        that produces it and the merge traces of its first and last parts. BPE pieces that are unreachable by merging
        are omitted.
        """
        normal_ids = self._ids_of(_NORMAL)
        if not self._is_bpe:
            return [
                (
                    self._pieces[piece_id],
                    piece_id,
                    float(self._scores[piece_id]),
                    None,
                    None,
                    None,
                )
                for piece_id in normal_ids
            ]
        ranks = np.unique(-self._scores, return_inverse=True)[1].tolist()
        rank_by_piece = {
            self._pieces[piece_id]: ranks[piece_id] for piece_id in normal_ids
        }
        merge_traces = (
            (piece_id, _trace_merges(self._pieces[piece_id], rank_by_piece))
            for piece_id in normal_ids
        )
        return [
            (self._pieces[piece_id], piece_id, 0.0, ranks[piece_id], *trace)
            for piece_id, trace in merge_traces
            if trace
        ]

    def normalize(self, texts: pa.Array) -> pa.Array:
        """Apply the model's normalizer to a binary array of valid UTF-8 texts."""
        if self._rewrites or self._trims_spaces:
            processor = sentencepiece.SentencePieceProcessor(
                model_proto=self._serialized
            )
            texts = pa.array(
                [processor.normalize(text.decode()) for text in texts.to_pylist()],
                pa.large_binary(),
            )
        elif self._adds_space:
            data, offsets = texts_to_bytes(texts)
            has_text = np.diff(offsets) > 0
            texts = bytes_to_texts(
                np.insert(data, offsets[:-1][has_text], ord(" ")),
                offsets + lengths_to_offsets(has_text),
            )
        return pc.replace_substring(texts, _META_SPACE, " ")

    def split_words(self, normalized: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts at positions that no piece can span. Return a flat word array and each text's offsets into it."""
        data, offsets = texts_to_bytes(normalized)
        is_split = np.ones(len(data) + 1, bool)
        contexts = _contexts(data)
        pair_status = self._pairs.take(contexts >> 8 & 0xFFFF)
        is_split[:-1] = pair_status == _NEVER_SPANNED
        ambiguous = (pair_status == _MAYBE_SPANNED).nonzero()[0]
        is_split[ambiguous] = ~np.any(
            [
                self._contexts[_hash_to_slots(contexts[ambiguous], mask)]
                for mask in _CONTEXT_MASKS[1:]
            ],
            0,
        )
        is_split[offsets] = True
        split_points = is_split.nonzero()[0]
        return bytes_to_texts(data, split_points), np.searchsorted(
            split_points, offsets
        )

    def segment_directly(self, words: list[bytes]) -> list[list[int]]:
        """Segment normalized words with the SentencePiece library."""
        if not words:
            return []
        processor = sentencepiece.SentencePieceProcessor(
            model_proto=self._serialized + _NO_NORMALIZER
        )
        return [processor.encode(word.decode()) for word in words]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode ID lists to texts. Null and out-of-range IDs decode as the unknown piece, and a null list as null."""
        flat_ids = ids.flatten().fill_null(self.unknown_id).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._types)), flat_ids, self.unknown_id
        )
        list_offsets = lengths_to_offsets(
            ids.value_lengths().fill_null(0).to_numpy()
        ).tolist()
        data, offsets = texts_to_bytes(self._surfaces.take(flat_ids))
        texts = []
        for (start, end), is_valid in zip(
            pairwise(list_offsets), ids.is_valid().to_pylist()
        ):
            text = data[
                offsets[start] + self._added_spaces(flat_ids[start:end]) : offsets[end]
            ].tobytes()
            texts.append(_decode_utf8_lossy(text) if is_valid else None)
        return pa.array(texts, pa.string())

    def _added_spaces(self, ids: np.ndarray) -> int:
        """Count the leading spaces added by the normalizer."""
        count = 0
        for piece_id in ids if self._adds_space or self._trims_spaces else ():
            if self._types[piece_id] != _CONTROL:
                count += self._types[piece_id] == _NORMAL and self._pieces[
                    piece_id
                ].startswith(" ")
                if not (self._trims_spaces and self._pieces[piece_id] == " "):
                    break
        return count

    def _ids_of(self, piece_type: int) -> list[int]:
        return (self._types == piece_type).nonzero()[0].tolist()


def _contexts(data: np.ndarray) -> np.ndarray:
    """For the split point before each byte, pack the two bytes on either side of it into a uint32."""
    return np.ndarray(len(data), "<u4", np.pad(data, 2), strides=1).copy()


def _hash_to_slots(contexts: np.ndarray, mask: int | np.ndarray) -> np.ndarray:
    return (contexts & mask) * np.uint32(0x9E3779B1) >> 32 - _SLOT_BITS


def _build_split_tables(pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Build a lookup table of whether pieces span each byte pair, and a hashed set of the byte contexts inside pieces.

    A false positive in the set only skips a split, leaving a longer word.
    """
    data, offsets = texts_to_bytes(pieces)
    is_inside = np.ones(len(data) + 1, bool)
    is_inside[offsets] = False
    positions = is_inside.nonzero()[0]
    contexts = _contexts(data)[positions]
    masks = _CONTEXT_MASKS[is_inside[positions - 1] + 2 * is_inside[positions + 1]]
    pair_status = np.full(1 << 16, _NEVER_SPANNED, np.uint8)
    spanned_contexts = np.zeros(1 << _SLOT_BITS, bool)
    pair_status[contexts >> 8 & 0xFFFF] = _MAYBE_SPANNED
    pair_status[contexts[masks == _CONTEXT_MASKS[0]] >> 8 & 0xFFFF] = pair_status[
        _UTF8_CONTINUATION_PAIRS
    ] = _SPANNED
    spanned_contexts[_hash_to_slots(contexts, masks)] = True
    return pair_status, spanned_contexts


def _trace_merges(
    piece: str, rank_by_piece: dict[str, int]
) -> tuple[list[int], list[int]] | None:
    """Apply BPE merges to a piece's characters and record the successive widths of its first and last parts.

    Each entry is ``rank * 256 + width``: the part keeps that width until all merges up to ``rank`` have been applied.
    """
    parts = list(piece)
    first_max_ranks = {}
    last_max_ranks = {}
    while len(piece) < 256:
        merges = [
            (rank_by_piece.get(left + right, _NO_MERGE_RANK), i)
            for i, (left, right) in enumerate(pairwise(parts))
        ]
        rank, position = min(merges, default=(_NO_MERGE_RANK, 0))
        for max_ranks, part in (
            (first_max_ranks, parts[0]),
            (last_max_ranks, parts[-1]),
        ):
            max_ranks[len(part)] = max(max_ranks.get(len(part), 0), rank)
        if rank == _NO_MERGE_RANK:
            break
        parts[position : position + 2] = [parts[position] + parts[position + 1]]
    if len(parts) > 1:
        return None
    return tuple(
        [rank * 256 + width for width, rank in max_ranks.items()]
        for max_ranks in (first_max_ranks, last_max_ranks)
    )


def _decode_utf8_lossy(text: bytes) -> str:
    try:
        return text.decode()
    except UnicodeDecodeError:
        return text.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a serialized protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            offset += size
            yield field_number, message[offset - size : offset]
