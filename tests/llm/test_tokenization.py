"""Tests for encoding and decoding against ``sentencepiece``. The small vocabularies are synthetic, not trained."""

import os
import random
import struct
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.support import create_documents_df, text
from tests.support.frames import read_rows, collect_tuples
from tierwatch.llm import queries, tokenization
from tierwatch.llm.lattice import build_suffix_array
from tierwatch.llm.piece_model import DEFAULT_MODEL_FILE, PieceModel
from tierwatch.llm.tokenization import Codec, decode, encode


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel.load()


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    )


def encode_proto_field(field_number: int, payload: bytes) -> bytes:
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def build_model_proto(
    scores: dict[str, float], model_type: int, normalizer: bytes = b""
) -> bytes:
    entries = [encode_proto_field(1, b"<unk>") + b"\x18\x02"]
    entries += [
        encode_proto_field(1, piece.encode()) + b"\x15" + struct.pack("<f", score)
        for piece, score in scores.items()
    ]
    return (
        b"".join(encode_proto_field(1, entry) for entry in entries)
        + encode_proto_field(2, bytes([0x18, model_type]))
        + encode_proto_field(3, normalizer)
    )


def test_sample_token_ids_match_sentencepiece_and_round_trip(spark, sample, library):
    expected = {
        doc_id: library.encode(content)
        for doc_id, content, *_ in read_rows(sample, "documents")
    }
    assert sorted(collect_tuples(queries.token_ids(spark, sample))) == [
        (doc_id, ids, len(ids), True) for doc_id, ids in expected.items()
    ]


def test_encodes_and_decodes_edge_case_texts(spark, model, library):
    texts = [
        None,
        "",
        " ",
        "<s>",
        "a\0b\n",
        "𠮷 😀 字",
        "a" * 50_001,
        " " * 1_003,
        text("long", 30_000, "dd"),
        "",
        "a▁b",
    ]
    encoded_df = encode(
        create_documents_df(spark, [(None, content) for content in texts]),
        model,
        check_round_trip=True,
    )
    expected = [
        (
            library.encode(t or ""),
            "▁" not in (t or ""),
            (t or "").replace("▁", " "),
            "mine",
        )
        for t in texts
    ]
    assert (
        collect_tuples(
            decode(encoded_df, model), "token_ids", "round_trips", "decoded", "result"
        )
        == expected
    )
    assert (
        collect_tuples(decode(encode(create_documents_df(spark, []), model), model))
        == []
    )


def test_decodes_null_special_and_invalid_token_ids(spark, model):
    ids_df = spark.sql(
        "VALUES (NULL), (array()), (array(1, 264, 2)), (array(NULL, 99999)), (array(258)) t(ids)"
    )
    assert [row.decoded for row in decode(ids_df, model, "ids").collect()] == [
        "",
        "",
        "a",
        " ⁇  ⁇ ",
        "\ufffd",
    ]


def test_random_piece_sequences_match_sentencepiece(model, library):
    rng = random.Random(0)
    fragments = [
        *model.pieces[259:],
        *[" ", "  ", "\n", "e", "=", "-", "\t", "𠮷"] * 2000,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(5_000)]
    codec = Codec(model)
    token_ids = codec.encode(pa.array(texts))
    assert (
        token_ids.to_pylist() == library.encode(texts)
        and codec.decode(token_ids).to_pylist() == texts
    )
    assert codec.encode(pa.array(["", ""])).to_pylist() == [[], []]


@pytest.mark.parametrize("remembered_bytes", [0, 5_000, 1 << 20])
def test_token_ids_are_independent_of_cache_state(
    model, library, monkeypatch, remembered_bytes
):
    monkeypatch.setattr(tokenization, "_REMEMBERED_BYTES", remembered_bytes)
    codec = Codec(model)
    for texts in ([text(n % 4, 200), text(n, 50, "bb")] for n in range(8)):
        assert codec.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@pytest.mark.parametrize(
    "model_type",
    [pytest.param(1, id="unigram"), pytest.param(2, id="bpe with tied ranks")],
)
@pytest.mark.parametrize("seed", range(3))
def test_small_models_without_byte_fallback_match_sentencepiece(model_type, seed):
    rng = random.Random(seed)
    multi_char_pieces = [
        "".join(letters)
        for size in (2, 3, 4)
        for letters in product("ab▁é", repeat=size)
    ]
    pieces = [
        *"ab▁é",
        *rng.sample(multi_char_pieces[:16], 11),
        *rng.sample(multi_char_pieces[16:], 120),
    ]
    score_resolution = 1 if model_type == 2 else 4096
    scores = {
        piece: -rng.randrange(score_resolution, 12 * score_resolution)
        / score_resolution
        for piece in pieces
    }
    model_proto = build_model_proto(scores, model_type)
    texts = [
        "".join(rng.choices("aaabbé  ?字", k=rng.randrange(30))) for _ in range(1_000)
    ]
    codec = Codec(PieceModel.parse(model_proto))
    reference_tokenizer = SentencePieceProcessor(model_proto=model_proto)
    token_ids = codec.encode(pa.array(texts))
    assert token_ids.to_pylist() == reference_tokenizer.encode(texts)
    assert codec.decode(token_ids).to_pylist() == [
        reference_tokenizer.decode(ids) for ids in token_ids.to_pylist()
    ]


def test_rejects_model_with_non_identity_normalization():
    with pytest.raises(ValueError, match="identity normalization"):
        PieceModel.parse(
            build_model_proto({"a": 0}, 1, normalizer=encode_proto_field(2, b"map"))
        )


@pytest.mark.parametrize("letters", [2, 3000])
def test_suffix_array_is_sorted(letters):
    symbols = np.tile(np.random.default_rng(0).integers(1, letters + 1, 700), 3)
    suffixes = [
        symbols[start : start + 40].tolist()
        for start in build_suffix_array(symbols, 40)
    ]
    assert suffixes == sorted(suffixes) and len(suffixes) == len(symbols)
