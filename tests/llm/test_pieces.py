"""Tests that the shared-prefix encoder and the decoder match the SentencePiece library."""

import struct
from random import Random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from fwdlake.errors import InvalidInputError
from fwdlake.llm import queries
from fwdlake.llm.pieces import PieceModel, decode_pieces, encode_pieces
from tests.builders import rows_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    stored,
    with_conflicting_columns,
    random_words,
)

EDGE_CASE_FRAGMENTS = [
    *"aeinst1 \n\r\t.;=-é日🙂▁\x00\ufffd",
    "    ",
    "the",
    "ing",
    "<s>",
    "<0x41>",
    "\U0001f9ff",
]

# Piece types in the SentencePiece model file format.
NORMAL, UNKNOWN, USER_DEFINED, BYTE = 1, 2, 4, 6


def make_unigram_model(
    scores: dict[str, float], user_defined: tuple[str, ...] = ()
) -> bytes:
    """Build a synthetic unigram model with byte fallback, serialised field by field as a protocol buffer."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    pieces = [
        ("<unk>", 0, UNKNOWN),
        *((f"<0x{byte:02X}>", 0, BYTE) for byte in range(256)),
        *((piece, score, NORMAL) for piece, score in scores.items()),
        *((piece, 0, USER_DEFINED) for piece in user_defined),
    ]
    entries = (
        encode_field(1, text.encode()) + struct.pack("<BfBB", 21, score, 24, piece_type)
        for text, score, piece_type in pieces
    )
    unigram_with_byte_fallback = encode_field(2, bytes([0x18, 1, 0x98, 0x02, 1]))
    no_normalisation = encode_field(3, b"")
    return b"".join(
        [
            *(encode_field(1, entry) for entry in entries),
            unigram_with_byte_fallback,
            no_normalisation,
        ]
    )


@pytest.fixture(scope="module")
def model_file():
    return queries.resolve_tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


def test_query_matches_sentencepiece_and_round_trips(spark, corpus, library):
    encodings = (
        (doc_id, library.encode(text))
        for doc_id, text in stored(corpus, "documents", "doc_id", "text")
    )
    expected = [(doc_id, ids, len(ids), True) for doc_id, ids in encodings]
    assert sorted(rows_of(queries.document_pieces(spark, corpus))) == sorted(expected)


def test_edge_case_texts_match_sentencepiece_and_round_trip(spark, model_file, library):
    rng = Random(0)
    fuzzed_texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(40)))
        for _ in range(2000)
    ]
    character_runs = [
        character * length for character in " =a" for length in range(1, 70)
    ]
    long_texts = [
        "".join(random_words(rng, 20_000)),
        " ".join(random_words(rng, 100_000)),
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *fuzzed_texts, *character_runs, *long_texts]),
        (None, "x"),
        (4, "x"),
    ]
    encoded = encode_pieces(documents(spark, rows), model_file)
    expected = [
        (doc_id, library.encode(text or ""), "▁" not in (text or ""))
        for doc_id, text in rows
    ]
    assert rows_of(encoded, "doc_id", "ids", "round_trip") == expected
    decoded = decode_pieces(with_conflicting_columns(encoded), model_file)
    assert rows_of(decoded) == [
        (doc_id, (text or "").replace("▁", " ")) for doc_id, text in rows
    ]


def test_decode_matches_sentencepiece_and_returns_null_for_invalid_ids(
    spark, model_file, library
):
    rng = Random(1)
    id_pool = [
        0,
        1,
        2,
        35,
        259,
        264,
        28705,
        *(3 + byte for byte in "é▁日".encode()),
        *rng.sample(range(32_000), 5),
    ]
    valid_sequences = [rng.choices(id_pool, k=rng.randrange(6)) for _ in range(3000)]
    rows = list(enumerate([*valid_sequences, None, [1, None], [32_000], [-1]]))
    decoded = decode_pieces(
        create_df(spark, "doc_id bigint, ids array<int>", rows), model_file
    )
    assert rows_of(decoded) == list(
        enumerate(
            [
                *(library.decode(ids) or "" for ids in valid_sequences),
                None,
                None,
                None,
                None,
            ]
        )
    )


def test_unigram_model_selects_highest_scoring_segmentation():
    rng = Random(2)
    vocabulary = {
        *"▁abc",
        *random_words(rng, 60, "abcd", 4),
        *(f"▁{word}" for word in random_words(rng, 20, "abc", 3)),
    }
    model_proto = make_unigram_model(
        {piece: -rng.randrange(64, 640) / 64 for piece in sorted(vocabulary)}
    )
    texts = [" ".join(random_words(rng, 8, "aabbccdé", 12)) for _ in range(500)]
    model = PieceModel(model_proto)
    assert model.agrees_with_library()
    actual = [ids.to_pylist() for ids in model.encode(pa.array(texts))]
    assert actual == SentencePieceProcessor(model_proto=model_proto).encode(texts)


def test_each_trie_node_is_scored_once(library, monkeypatch):
    model = PieceModel(library.serialized_model_proto())
    visited = []
    original_advance = model._advance

    def spy_advance(word, end, states):
        visited.append(word[:end])
        return original_advance(word, end, states)

    monkeypatch.setattr(model, "_advance", spy_advance)
    model.encode(pa.array(["then the them", "to the then"]))
    assert visited == ["▁", "▁t", "▁th", "▁the", "▁them", "▁then", "▁to"]


def test_empty_input_returns_no_rows_and_model_with_cross_word_pieces_is_rejected(
    spark, model_file, tmp_path
):
    assert rows_of(encode_pieces(documents(spark, []), model_file)) == []
    (tmp_path / "across.model").write_bytes(
        make_unigram_model({"a": -1.5, "▁": -1.5}, user_defined=("a▁a",))
    )
    with pytest.raises(InvalidInputError):
        encode_pieces(documents(spark, []), tmp_path / "across.model")
