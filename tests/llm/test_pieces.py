"""Tests comparing encoding and decoding with the SentencePiece library."""

import random
import struct
from itertools import product
from os import environ
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from metricwatch.llm.piece_model import DEFAULT_MODEL_FILE, PieceModel
from metricwatch.llm.pieces import decode_documents, encode_documents
from metricwatch.llm.queries import piece_ids
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    sort_rows,
    random_text,
    collect_tuples,
    with_conflicting_columns,
)
from tests.support import make_df

UNIGRAM, BPE = 1, 2


def load_public_model() -> bytes:
    return (Path(environ["TOKENIZER_DIR"]) / DEFAULT_MODEL_FILE).read_bytes()


def build_test_model(
    model_type: int, scores: dict[str, float], last_type: int = 1
) -> bytes:
    """Build a serialized model with the given pieces, whitespace trimming and no byte fallback."""

    def encode_field(field_number: int, value: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(value)]) + value

    entries = [
        ("<unk>", 0, 2),
        ("<s>", 0, 3),
        *((piece, score, 1) for piece, score in scores.items()),
    ]
    pieces = [
        encode_field(
            1,
            encode_field(1, piece.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )
        for piece, score, piece_type in [*entries, ("z", -1, last_type)]
    ]
    return (
        b"".join(pieces)
        + encode_field(2, bytes([0x18, model_type]))
        + encode_field(3, encode_field(1, b"identity"))
    )


def assert_matches_sentencepiece(spark, model_proto: bytes, rows: list[tuple]) -> None:
    processor = SentencePieceProcessor(model_proto=model_proto)
    encoded = [
        (doc_id, text or "", processor.encode(text or "")) for doc_id, text in rows
    ]
    expected = sort_rows(
        (doc_id, ids, len(ids), processor.decode(ids) == text)
        for doc_id, text, ids in encoded
    )
    assert (
        collect_tuples(
            encode_documents(
                make_documents_df(spark, rows),
                PieceModel(model_proto),
                block_bytes=100_000,
            )
        )
        == expected
    )


def test_encoding_matches_sentencepiece_on_edge_cases(spark):
    texts = [
        None,
        "",
        " ",
        "  lead and trail  ",
        "a\n\n\tb\r\n",
        "<s> <unk> <0x41>",
        "meta▁symbol",
        "\x00𠜎🫠 日本語 ǅ",
    ]
    texts += ["internationalization's 12345 ();\r", "x" + " " * 37 + "y"]
    texts += ["a" * 255, "a" * 254, " " * 5000, "ab" * 50_000]
    texts += ["-" * n + "=" * (40 - n) for n in range(40)] + [
        f"{random_text(1, 3000)}\n" * 8
    ]
    assert_matches_sentencepiece(
        spark, load_public_model(), [*enumerate(texts), (3, texts[3]), (None, "no id")]
    )


@pytest.mark.parametrize("model_type", [UNIGRAM, BPE])
def test_encoding_matches_sentencepiece_with_random_and_tied_scores(spark, model_type):
    rng = random.Random(model_type)
    multichar_pieces = [
        "".join(chars)
        for length in (2, 3, 4, 5)
        for chars in product("ab▁é", repeat=length)
    ]
    pieces = [*"ab▁é", *(piece for piece in multichar_pieces if rng.random() < 0.7)]
    model_proto = build_test_model(
        model_type, {piece: -rng.randint(1, 40) / 4 for piece in pieces}
    )
    texts = ["".join(rng.choices("aabbé ?", k=rng.randint(0, 40))) for _ in range(1500)]
    assert_matches_sentencepiece(
        spark, model_proto, list(enumerate([*texts, "?", "?", "abé" * 200]))
    )


def test_sample_documents_match_sentencepiece_and_round_trip(spark, sample_dir):
    processor = SentencePieceProcessor(model_proto=load_public_model())
    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    expected = sort_rows(
        (row["doc_id"], processor.encode(row["text"]), True) for row in rows
    )
    assert (
        collect_tuples(piece_ids(spark, sample_dir), "doc_id", "ids", "round_trips")
        == expected
    )


def test_decoding_matches_sentencepiece_on_arbitrary_ids(spark):
    rng = random.Random(1)
    processor = SentencePieceProcessor(model_proto=load_public_model())
    id_sequences = [
        rng.choices([0, 1, 2, 35, 28705, *range(100, 400)], k=rng.randint(0, 8))
        for _ in range(500)
    ]
    rows = [*enumerate(id_sequences), (500, None), (501, [None, -1, 32_000])]
    encoded_df = with_conflicting_columns(
        make_df(spark, rows, "doc_id bigint, ids array<int>")
    )
    texts = [*map(processor.decode, id_sequences), None, " ⁇ " * 3]
    decoded_df = decode_documents(encoded_df, PieceModel.load())
    assert collect_tuples(decoded_df, "doc_id", "text", *CONFLICTING_COLUMNS) == [
        (n, text, *CONFLICTING_COLUMNS) for n, text in enumerate(texts)
    ]


def test_encoding_handles_empty_input_and_null_text(spark):
    model = PieceModel(build_test_model(UNIGRAM, {"a": -1}))
    assert collect_tuples(encode_documents(make_documents_df(spark, []), model)) == []
    assert collect_tuples(
        encode_documents(make_documents_df(spark, [(1, None)]), model)
    ) == [(1, [], 0, True)]


def test_rejects_user_defined_pieces():
    with pytest.raises(ValueError, match="user-defined"):
        PieceModel(build_test_model(BPE, {"a": -1}, last_type=4))
