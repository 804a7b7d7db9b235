"""SentencePiece encoding by unigram Viterbi search (Kudo, 2018), and decoding.

Unigram models provide log probabilities, so their token ids match the SentencePiece library. BPE
models only provide ranks, which are converted to log probabilities using Zipf's law. The resulting
ids are valid for the vocabulary and decode to the same text, but differ from BPE merge output.
"""

from __future__ import annotations

import math
from itertools import pairwise
from os import PathLike

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from holdfast.llm.double_array import DoubleArrayTrie
from holdfast.llm.tasks import append_computed_columns, offsets, concat_ranges

SPACE_MARKER = "▁"
SPACE = ord(" ")
UNKNOWN_ID = -1
UNKNOWN_PENALTY = 10.0
UNKNOWN_SURFACE = " ⁇ "
# Probe text that is modified by every SentencePiece normalisation rule.
NORMALISATION_PROBE = " \ufb01A  e\u0301\t "
MAX_CACHE_BYTES = 1 << 22


class PieceModel:
    """Batch encoder and decoder for the vocabulary of a SentencePiece model file."""

    def __init__(self, model_path: str | PathLike):
        processor = SentencePieceProcessor(model_file=str(model_path))
        self.unknown_id = processor.unk_id()
        self.adds_space = processor.normalize("a") != "a"
        unchanged = (" " * self.adds_space + NORMALISATION_PROBE).replace(
            " ", SPACE_MARKER
        )
        self.normaliser = (
            None if processor.normalize(NORMALISATION_PROBE) == unchanged else processor
        )

        # Store the space marker as a space, so byte fallback preserves literal markers in the input.
        surfaces, vocab, byte_ids = [], {}, {}
        for piece_id in range(processor.get_piece_size()):
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                byte_ids[surfaces[-1][0]] = piece_id
            elif processor.is_control(piece_id):
                surfaces.append(b"")
            elif processor.is_unknown(piece_id):
                surfaces.append(UNKNOWN_SURFACE.encode())
            else:
                surfaces.append(piece.replace(SPACE_MARKER, " ").encode())
                if not processor.is_unused(piece_id):
                    vocab[surfaces[-1]] = piece_id
        self.surfaces = pa.array(surfaces, pa.binary())
        self.byte_ids = (
            np.array([byte_ids[byte] for byte in range(256)]) if byte_ids else None
        )
        self.trie = DoubleArrayTrie(vocab)
        self.splits_words = not any(b" " in surface.lstrip(b" ") for surface in vocab)

        piece_ids = list(vocab.values())
        scores = _to_log_probs(
            np.array([processor.get_score(piece_id) for piece_id in piece_ids])
        )
        # The extra trailing element holds the score for UNKNOWN_ID.
        self.scores = np.full(
            len(surfaces) + 1, scores.min(initial=0) - UNKNOWN_PENALTY
        )
        self.scores[piece_ids] = scores
        self.known_words = pa.array([], pa.binary())
        self.known_ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        data, text_offsets = _to_bytes_and_offsets(self._prepare(texts.fill_null("")))
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.splits_words:
            is_boundary[1:-1] = (data[1:] == SPACE) & (data[:-1] != SPACE)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = _to_binary_array(data, word_offsets).dictionary_encode()
        encoded = self._encode_words(words.dictionary).take(words.indices)
        id_offsets = encoded.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return pa.ListArray.from_arrays(
            id_offsets, encoded.values, mask=texts.is_null()
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        flat_ids = ids.flatten().fill_null(UNKNOWN_ID).to_numpy()
        valid_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self.surfaces)), flat_ids, self.unknown_id
        )
        data, piece_offsets = _to_bytes_and_offsets(self.surfaces.take(valid_ids))
        text_offsets = piece_offsets[
            offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        texts = [
            text.decode(errors="replace").removeprefix(" " * self.adds_space)
            for text in _to_binary_array(data, text_offsets).to_pylist()
        ]
        return pa.array(
            texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False)
        )

    def _prepare(self, texts: pa.Array) -> pa.Array:
        if self.normaliser is not None:
            normalised = map(self.normaliser.normalize, texts.to_pylist())
            return pa.array(
                [text.replace(SPACE_MARKER, " ") for text in normalised], pa.string()
            )
        prefix = pc.if_else(pc.equal(texts, ""), "", " " * self.adds_space)
        return pc.binary_join_element_wise(prefix, texts.cast(pa.string()), "")

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode distinct words, using a bounded cache to skip most Viterbi searches."""
        cache_indices = pc.index_in(words, self.known_words)
        new_words = words.filter(cache_indices.is_null())
        ids = pa.concat_arrays(
            [self.known_ids, self._search(*_to_bytes_and_offsets(new_words))]
        )
        new_indices = pa.array(np.arange(len(self.known_ids), len(ids), dtype=np.int32))
        if self.known_words.nbytes + new_words.nbytes <= MAX_CACHE_BYTES:
            self.known_words, self.known_ids = (
                pa.concat_arrays([self.known_words, new_words]),
                ids,
            )
        return ids.take(
            pc.replace_with_mask(cache_indices, cache_indices.is_null(), new_indices)
        )

    def _search(self, data: np.ndarray, word_offsets: np.ndarray) -> pa.Array:
        """Return the token ids of the most probable segmentation of each word."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[word_offsets] = True
        char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data)).astype(
            np.int32
        )
        starts, ends, piece_ids = self.trie.find_all(
            data, char_offsets[:-1], is_boundary
        )

        # Add an unknown-token edge for each character that has no single-character piece.
        char_ends = np.zeros(len(data), np.int32)
        char_ends[char_offsets[:-1]] = char_offsets[1:]
        char_ends[starts[char_ends[starts] == ends]] = 0
        unknown_starts = np.flatnonzero(char_ends).astype(np.int32)
        starts = np.append(starts, unknown_starts)
        ends = np.append(ends, char_ends[unknown_starts])
        piece_ids = np.append(
            piece_ids, np.full(len(unknown_starts), UNKNOWN_ID, np.int32)
        )

        path = viterbi_path(starts, ends, self.scores[piece_ids], len(data))
        starts = starts[path]
        ends = ends[path]
        piece_ids = piece_ids[path]
        is_unknown = piece_ids == UNKNOWN_ID
        if self.byte_ids is None:
            id_counts = np.where(
                is_unknown & np.roll(is_unknown, 1) & ~is_boundary[starts], 0, 1
            )
            fallback = self.unknown_id
        else:
            id_counts = np.where(is_unknown, ends - starts, 1)
            fallback = self.byte_ids[
                data[concat_ranges(starts[is_unknown], id_counts[is_unknown])]
            ]
        ids = np.repeat(piece_ids, id_counts)
        ids[ids == UNKNOWN_ID] = fallback
        id_offsets = offsets(id_counts)[np.searchsorted(starts, word_offsets)]
        return pa.ListArray.from_arrays(id_offsets.astype(np.int32), ids)


def encode_pieces(
    docs: DataFrame,
    model: PieceModel,
    *,
    text_column: str = "text",
    output: str = "ids",
) -> DataFrame:
    """Add the token ids of each full text, replacing any column named ``output``.

    Null text yields null and empty text yields an empty list. Out-of-vocabulary characters fall
    back to their UTF-8 bytes, or to one unknown id per run if the model has no byte pieces. Ties
    between segmentations are broken in favour of the longer last piece. Rows are encoded
    independently, and empty input yields an empty DataFrame.
    """
    return append_computed_columns(
        docs, text_column, f"`{output}` array<int>", lambda texts: [model.encode(texts)]
    )


def encode_and_verify(
    docs: DataFrame, model: PieceModel, *, text_column: str = "text"
) -> DataFrame:
    """Add ``ids`` as in ``encode_pieces``, and ``round_trip``, true if they decode to the input.

    Both columns are null for null text. Encoding and decoding share one worker, which uses half the
    memory of chaining the two steps.
    """

    def encode_and_verify_batch(texts: pa.Array) -> list[pa.Array]:
        ids = model.encode(texts)
        return [ids, pc.equal(model.decode(ids), texts)]

    return append_computed_columns(
        docs, text_column, "ids array<int>, round_trip boolean", encode_and_verify_batch
    )


def decode_pieces(
    df: DataFrame, model: PieceModel, *, ids_column: str = "ids", output: str = "text"
) -> DataFrame:
    """Add the decoded text of each token id list, replacing any column named ``output``.

    A null list yields null. Control ids are skipped; null, unknown and out-of-range ids decode to
    " ⁇ "; invalid UTF-8 bytes decode to U+FFFD.
    """
    return append_computed_columns(
        df, ids_column, f"`{output}` string", lambda ids: [model.decode(ids)]
    )


def viterbi_path(
    starts: np.ndarray, ends: np.ndarray, scores: np.ndarray, length: int
) -> np.ndarray:
    """Return the ordered edge indices of the highest-scoring path from position 0 to ``length``.

    Positions that no edge spans are cut points shared by every path. The segments between them are
    independent, so each search step is vectorised across all segments.
    """
    positions = np.arange(length + 1, dtype=np.int32)
    max_ends = np.zeros(length + 1, np.int32)
    np.maximum.at(max_ends, starts + 1, ends)
    is_cut_point = np.maximum.accumulate(max_ends) <= positions
    depths = (positions - np.maximum.accumulate(positions * is_cut_point))[starts]
    depths = depths.astype(np.min_scalar_type(depths.max(initial=0)))
    edges_by_depth = np.argsort(depths, kind="stable")
    counts = np.bincount(depths)

    best_scores = np.full(length + 1, -np.inf)
    backpointers = np.zeros(length + 1, np.int64)
    for lo, hi in pairwise(offsets(counts[counts > 0]).tolist()):
        edges = edges_by_depth[lo:hi]
        targets = ends[edges]
        path_scores = scores[edges] + (best_scores[starts[edges]] if lo else 0.0)
        is_better = path_scores > best_scores[targets]
        targets = targets[is_better]
        best_scores[targets], backpointers[targets] = (
            path_scores[is_better],
            edges[is_better],
        )

    on_path = np.zeros(length + 1, bool)
    frontier = np.flatnonzero(is_cut_point)[1:]
    while len(frontier):
        on_path[frontier] = True
        frontier = starts[backpointers[frontier]]
        frontier = frontier[~is_cut_point[frontier]]
    return backpointers[on_path]


def _to_log_probs(scores: np.ndarray) -> np.ndarray:
    """Convert integer rank scores to Zipf log probabilities; return other scores unchanged."""
    if not np.array_equal(scores, np.round(scores)):
        return scores
    ranks = np.argsort(np.argsort(-scores, kind="stable")) + 1
    harmonic = math.log(len(scores) + 1) + np.euler_gamma
    # Round to float32, like native model scores, so that sums are exact and ties compare equal.
    return (-np.log(ranks * harmonic)).astype(np.float32).astype(float)


def _to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets, including the end offset."""
    _, value_offsets, data = values.buffers()
    value_offsets = np.frombuffer(
        value_offsets, np.int32, len(values) + 1, 4 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[value_offsets[0] : value_offsets[-1]],
        value_offsets - value_offsets[0],
    )


def _to_binary_array(data: np.ndarray, value_offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(value_offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(value_offsets) - 1, buffers)
