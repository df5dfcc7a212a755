"""Tests for SentencePiece encoding using the reference library, exhaustive path search and round trips."""

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from eventferry.llm.jobs import PIECE_MODEL
from eventferry.llm.pieces import (
    PieceCodec,
    decode_pieces,
    encode_pieces,
    read_vocabulary_file,
)
from tests.llm.corpus import DOCUMENT_SCHEMA, make_edge_case_documents
from tests.support import assert_same_rows, get_final_plan, read_table_rows

FRAGMENTS = st.sampled_from(
    [
        "the",
        "ing",
        "a",
        " ",
        "   ",
        "\n",
        "\r",
        "</s>",
        "<0x41>",
        "==",
        "12",
        "é",
        "字",
        "😀",
    ]
)
TEXTS = st.lists(
    st.lists(FRAGMENTS | st.text(max_size=3), max_size=12).map("".join), max_size=5
)


@pytest.fixture(scope="module")
def model():
    return read_vocabulary_file(PIECE_MODEL)


@pytest.fixture(scope="module")
def codec(model):
    return PieceCodec(model)


@pytest.fixture(scope="module")
def library(model):
    return sentencepiece.SentencePieceProcessor(model_proto=model)


@pytest.fixture(scope="module")
def unigram(model):
    """Return a unigram codec with the same pieces and synthetic scores, plus the piece-to-score mapping."""
    proto = ModelProto.FromString(model)
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece_id, piece in enumerate(proto.pieces):
        piece.score = -1 - piece_id * 7_919 % 1_024 / 64
    return PieceCodec(proto.SerializeToString()), {
        piece.piece: piece.score for piece in proto.pieces
    }


def test_document_token_ids_match_sentencepiece(codec, library, sample_dir):
    texts = [row["text"] for row in read_table_rows(sample_dir, "documents")] + [
        " " * 1_001,
        "ab" * 5_000,
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@settings(max_examples=400)
@given(TEXTS)
def test_arbitrary_text_matches_sentencepiece_and_round_trips(codec, library, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert codec.decode(ids).to_pylist() == texts
    assert all(
        actual == library.encode(text)
        for actual, text in zip(ids.to_pylist(), texts)
        if "▁" not in text
    )


@settings(max_examples=200)
@given(st.text("etainshr", min_size=1, max_size=10))
def test_unigram_segmentation_maximizes_score(unigram, word):
    codec, scores = unigram

    def find_best_score(suffix):
        prefixes = [
            suffix[:size]
            for size in range(1, len(suffix) + 1)
            if suffix[:size] in scores
        ]
        return max(
            (
                scores[prefix] + find_best_score(suffix[len(prefix) :])
                for prefix in prefixes
            ),
            default=0,
        )

    pieces = codec.segment(word)
    assert "".join(pieces) == word and sum(map(scores.get, pieces)) == find_best_score(
        word
    )


def test_decode_skips_control_tokens_and_replaces_invalid_bytes(codec, library):
    ids = [
        [library.bos_id(), *library.encode("hi"), None, library.eos_id()],
        [library["<0xE2>"]],
        None,
    ]
    assert codec.decode(pa.array(ids, pa.list_(pa.int32()))).to_pylist() == [
        "hi",
        "\ufffd",
        "",
    ]


def test_rejects_model_with_lossy_normalization(model):
    proto = ModelProto.FromString(model)
    proto.normalizer_spec.remove_extra_whitespaces = True
    with pytest.raises(ValueError, match="normalisation"):
        PieceCodec(proto.SerializeToString())


def test_edge_cases_round_trip_without_shuffle(spark, codec):
    docs_df = spark.createDataFrame(
        [(*row, "old") for row in make_edge_case_documents()],
        f"{DOCUMENT_SCHEMA}, token_ids string",
    )
    encoded_df = encode_pieces(docs_df, codec, verify=True)
    decoded_df = decode_pieces(encoded_df.drop("text"), codec)
    assert_same_rows(
        decoded_df.select("doc_id", "text", "round_trip"),
        [(i, text or "", True) for i, text in make_edge_case_documents()],
    )
    assert encoded_df.filter(
        "n_tokens <> size(token_ids) OR (n_tokens = 0) <> (coalesce(text, '') = '')"
    ).isEmpty()
    assert "Exchange" not in get_final_plan(encoded_df)
    assert encode_pieces(docs_df.limit(0), codec).collect() == []
