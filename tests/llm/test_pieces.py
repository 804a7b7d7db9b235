"""Test that encoding matches SentencePiece unigram segmentation and decoding restores the text."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from holdfast.llm import queries
from holdfast.llm.double_array import DoubleArrayTrie
from holdfast.llm.pieces import PieceModel, decode_pieces, encode_pieces
from tests.llm.support import collect_by_key, prose, table

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  two  spaces ",
    "\ttab\r\n",
    "😀🜁 梦ꙮꙮ",
    "\x00",
    "<s><0x41></s>",
    "a" * 99,
]


@pytest.fixture(scope="module")
def model(tokenizer_dir):
    return PieceModel(tokenizer_dir / queries.PIECE_MODEL_FILE)


@given(st.sets(st.binary(min_size=1, max_size=4), max_size=60), st.randoms())
@settings(deadline=None, max_examples=50)
def test_trie_finds_all_matches(keys, rng):
    key_to_id = {key: index for index, key in enumerate(sorted(keys))}
    data = b"".join(rng.choices([*key_to_id, b"\0", b"\xff"], k=12))
    boundaries = np.arange(len(data) + 1) == len(data)
    trie = DoubleArrayTrie(key_to_id)
    matches = trie.find_all(
        np.frombuffer(data, np.uint8), np.arange(len(data)), boundaries
    )
    assert sorted(zip(*matches)) == [
        (start, end, key_to_id[data[start:end]])
        for start in range(len(data))
        for end in range(start, len(data) + 1)
        if data[start:end] in key_to_id
    ]


@pytest.mark.parametrize("lossless", [True, False])
def test_unigram_token_ids_match_sentencepiece(
    tokenizer_dir, tmp_path, tiny_source, lossless
):
    """Convert the vocabulary to a unigram model, using scores that sum without rounding error."""
    model_pb2 = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    proto = model_pb2.ModelProto.FromString(
        (tokenizer_dir / queries.PIECE_MODEL_FILE).read_bytes()
    )
    proto.trainer_spec.model_type = model_pb2.TrainerSpec.UNIGRAM
    proto.trainer_spec.byte_fallback = lossless
    proto.normalizer_spec.remove_extra_whitespaces = not lossless
    rng = random.Random(9)
    for piece in proto.pieces:
        piece.score = -rng.randint(100, 900) / 64
        if piece.type == piece.BYTE and not lossless:
            piece.type = piece.CONTROL
    (tmp_path / "unigram.model").write_bytes(proto.SerializeToString())

    reference = SentencePieceProcessor(model_file=str(tmp_path / "unigram.model"))
    model = PieceModel(tmp_path / "unigram.model")
    texts = EDGE_CASE_TEXTS + [doc["text"] for doc in table(tiny_source, "documents")]
    ids = model.encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts)
    assert model.decode(ids).to_pylist() == [
        reference.decode(sequence) for sequence in ids.to_pylist()
    ]


@given(st.lists(st.none() | st.text() | st.text(" ▁ab\n"), max_size=5))
@settings(deadline=None)
def test_round_trips_arbitrary_text(model, texts):
    assert model.decode(model.encode(pa.array(texts, pa.string()))).to_pylist() == texts


def test_round_trips_edge_case_rows(frame, model):
    texts = [
        None,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        prose(random.Random(10), 200_000),
        "=" * 20_000,
    ]
    rows = [(*row, "old") for row in enumerate(texts)]
    docs = frame(rows, "doc_id long, text string, IDS string")
    rows = collect_by_key(decode_pieces(encode_pieces(docs, model), model))
    assert [rows[doc_id]["text"] for doc_id in range(len(texts))] == texts
    assert rows[0] == {"doc_id": 0, "ids": None, "text": None} and rows[1]["ids"] == []


def test_decode_handles_special_and_invalid_token_ids(model):
    ids = pa.array(
        [[1, 2], [0, -5, 10**6, None], [3 + 0xFF], None], pa.list_(pa.int32())
    )
    assert model.decode(ids).to_pylist() == ["", "⁇  ⁇  ⁇  ⁇ ", "�", None]


def test_sentencepiece_decodes_encoded_sample_corpus(
    spark, small_source, tokenizer_dir
):
    reference = SentencePieceProcessor(
        model_file=str(tokenizer_dir / queries.PIECE_MODEL_FILE)
    )
    encoded = collect_by_key(queries.piece_encodings(spark, small_source))
    for doc in table(small_source, "documents"):
        row = encoded[doc["doc_id"]]
        assert reference.decode(row["ids"]) == doc["text"]
        assert row["round_trip"] and row["n_tokens"] == len(row["ids"])
