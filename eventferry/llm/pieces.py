"""SentencePiece encoding and decoding, using Viterbi search over Aho-Corasick matches.

An automaton built from all pieces scans each word once. At each position, its output links yield
every piece that ends there, and each match relaxes that position's best score. Out-of-vocabulary
characters use byte fallback, so decoding is lossless.

In a unigram model, scores are log probabilities and the encoding is the highest-scoring path. In a
BPE model, scores rank the merges, and the encoding is the unique path on which every adjacent pair
of pieces is also what BPE produces for that pair in isolation. The search rejects all other
transitions, so it returns the ids expected by a language model trained with that vocabulary. The
only difference from the SentencePiece library is that a literal U+2581 is encoded as bytes instead
of being treated as a space.
"""

import os
import sys
from functools import cached_property, lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from eventferry.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    pack,
    python_values,
    unpack,
)
from eventferry.llm.memo import WordCache
from eventferry.llm.tasks import Columns, plain_text, with_computed_columns

_SPACE_MARKER = "\u2581"
_PAIR_CACHE_SIZE = 1 << 18
_PieceType = ModelProto.SentencePiece


def read_vocabulary_file(name: str, folder: str | None = None) -> bytes:
    """Read a tokenizer file from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


class PieceCodec:
    """Encoder and decoder built from the contents of a lossless SentencePiece ``.model`` file.

    The model must be unigram or BPE with byte fallback, no text normalization and no user-defined
    pieces. Control pieces such as ``</s>`` are treated as plain text when they appear in the input.
    """

    def __init__(self, model: bytes):
        self._model = model
        proto = ModelProto.FromString(model)
        types = {piece.type for piece in proto.pieces}
        normalizes = (
            proto.normalizer_spec.precompiled_charsmap
            or proto.normalizer_spec.remove_extra_whitespaces
        )
        if (
            normalizes
            or _PieceType.BYTE not in types
            or types & {_PieceType.USER_DEFINED, _PieceType.UNUSED}
        ):
            raise ValueError(
                "only models with byte fallback and without normalisation or added pieces are supported"
            )
        self._has_merges = proto.trainer_spec.model_type == TrainerSpec.BPE
        self._prefix = " " if proto.normalizer_spec.add_dummy_prefix else ""
        self._ids = {}
        self._scores = {}
        self._byte_ids = {}
        surfaces = []
        for piece_id, piece in enumerate(proto.pieces):
            surface = b""
            if piece.type == _PieceType.NORMAL:
                text = piece.piece.replace(_SPACE_MARKER, " ")
                self._ids[text], self._scores[text], surface = (
                    piece_id,
                    piece.score,
                    text.encode(),
                )
            elif piece.type == _PieceType.BYTE:
                surface = bytes.fromhex(piece.piece[3:5])
                self._byte_ids[surface[0]] = piece_id
            elif piece.type == _PieceType.UNKNOWN:
                surface = proto.trainer_spec.unk_surface.encode()
            surfaces.append(surface)
        self._surfaces = pa.array(surfaces, pa.large_binary())
        if not set("".join(self._ids)) <= self._ids.keys():
            raise ValueError("every character of a piece must be a piece itself")
        self._stay_apart = lru_cache(_PAIR_CACHE_SIZE)(self._merges_keep_apart)

    def __reduce__(self) -> tuple:
        return PieceCodec, (self._model,)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids.

        If no piece contains a pair of adjacent characters, every segmentation has a boundary between
        them. Texts are split into *words* at those boundaries, and each distinct word is segmented once.
        """
        texts = texts.fill_null("")
        prefixed = pc.if_else(
            pc.equal(texts, ""),
            texts,
            pc.binary_join_element_wise(self._prefix, texts, ""),
        )
        data, text_offsets = unpack(prefixed)
        char_index, can_split = self._character_pairs
        char_ids = char_index.take(
            np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        )
        is_boundary = np.append(data & 0xC0 != 0x80, True)
        is_boundary[np.flatnonzero(is_boundary)[1:-1]] = can_split.take(
            char_ids[:-1] * len(can_split) + char_ids[1:]
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pack(data, word_offsets).view(pa.string()).dictionary_encode()
        encoded = self._memo(words.dictionary, words.indices.to_numpy())
        return to_list_array(
            encoded.values,
            encoded.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids, skipping control pieces and null ids and replacing invalid UTF-8 with U+FFFD."""
        data, piece_offsets = unpack(self._surfaces.take(ids.flatten()))
        texts = pack(
            data,
            piece_offsets[
                lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
            ],
        )
        decoded = [
            text.decode(errors="replace").removeprefix(self._prefix)
            for text in python_values(texts)
        ]
        return pa.array(decoded, pa.string())

    def segment(self, word: str) -> list[str]:
        """Return the Viterbi segmentation of a word. All its characters must be in the vocabulary."""
        best_score = [0.0] + [-np.inf] * len(word)
        last_piece = [""] * (len(word) + 1)
        is_unigram = not self._has_merges
        is_valid_pair = self._stay_apart
        for end, (piece, length, score) in self._automaton.iter(word):
            end += 1
            score += best_score[end - length]
            if score > best_score[end] and (
                is_unigram or is_valid_pair(last_piece[end - length], piece)
            ):
                best_score[end], last_piece[end] = score, piece
        path, end = [], len(word)
        while end:
            path.append(last_piece[end])
            end -= len(last_piece[end])
        return path[::-1]

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece, score in self._scores.items():
            automaton.add_word(
                piece, (piece, len(piece), 0.0 if self._has_merges else score)
            )
        automaton.make_automaton()
        return automaton

    @cached_property
    def _character_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """An index for each code point, and a matrix marking the index pairs that are never adjacent in a piece.

        Code points that appear in no multi-character piece have index 0.
        """
        pairs = np.array(
            [
                (ord(left), ord(right))
                for piece in self._ids
                for left, right in zip(piece, piece[1:])
            ],
            int,
        )
        code_points = np.unique(pairs)
        char_index = np.zeros(sys.maxunicode + 1, np.int32)
        char_index[code_points] = np.arange(1, len(code_points) + 1)
        can_split = np.ones((len(code_points) + 1, len(code_points) + 1), bool)
        can_split[tuple(char_index[pairs.reshape(-1, 2)].T)] = False
        return char_index, can_split

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(
            lambda words: pa.array(map(self._word_ids, words), pa.list_(pa.int32())),
            np.int32,
        )

    def _word_ids(self, word: str) -> list[int]:
        if word[0] not in self._ids:
            return [self._byte_ids[byte] for byte in word.encode()]
        return [self._ids[piece] for piece in self.segment(word)]

    def _merges_keep_apart(self, left: str, right: str) -> bool:
        """Return whether BPE on ``left + right`` yields exactly these pieces. ``left`` may be empty."""
        get_score = self._scores.get
        symbols = list(left + right)
        merge_scores = [
            get_score(first + second, -np.inf)
            for first, second in zip(symbols, symbols[1:])
        ]
        while merge_scores and (best_score := max(merge_scores)) > -np.inf:
            pos = merge_scores.index(best_score)
            symbols[pos] += symbols.pop(pos + 1)
            del merge_scores[pos]
            if pos:
                merge_scores[pos - 1] = get_score(
                    symbols[pos - 1] + symbols[pos], -np.inf
                )
            if pos < len(merge_scores):
                merge_scores[pos] = get_score(symbols[pos] + symbols[pos + 1], -np.inf)
        return symbols == ([left, right] if left else [right])


def encode_pieces(
    docs: DataFrame, codec: PieceCodec, *, verify: bool = False
) -> DataFrame:
    """Tokenize each full ``text`` and add ``token_ids`` and ``n_tokens``. Null or empty text has no tokens.

    Rows are encoded independently, without a shuffle. With ``verify``, the ids are decoded in the
    same pass and ``round_trip`` records whether the result matches the input.
    """
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(codec)

    def encode_batch(texts: pa.Array) -> Columns:
        ids = broadcast_codec.value.encode(texts)
        verification = (
            {"round_trip": pc.equal(broadcast_codec.value.decode(ids), texts)}
            if verify
            else {}
        )
        return {"token_ids": ids, "n_tokens": ids.value_lengths(), **verification}

    ddl = "token_ids array<int>, n_tokens long" + (
        ", round_trip boolean" if verify else ""
    )
    return with_computed_columns(docs, encode_batch, ddl, plain_text())


def decode_pieces(encoded: DataFrame, codec: PieceCodec) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column. A null list gives an empty string; an unknown id is an error."""
    broadcast_codec = encoded.sparkSession.sparkContext.broadcast(codec)
    return with_computed_columns(
        encoded,
        lambda ids: {"text": broadcast_codec.value.decode(ids)},
        "text string",
        col("token_ids"),
    )
