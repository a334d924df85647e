"""SentencePiece encoding and decoding with the unigram model (Kudo, ACL 2018).

Text is segmented into the pieces with the highest total log score. Out-of-vocabulary characters fall back to
their UTF-8 bytes, so the round trip is lossless. Encoding and decoding each take one pass with no shuffle.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import col, make_valid_utf8
from sentencepiece import sentencepiece_model_pb2 as model_format

from deedbook.llm.batches import apply_in_slices, make_struct_array, sanitise_text
from deedbook.llm.ragged import Ragged, expand_spans
from deedbook.llm.trie import DoubleArrayTrie

SPACE_MARKER = "▁"
# Piece types, as numbered in a SentencePiece model file.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)

_UNKNOWN_TEXT = " ⁇ "
_FALLBACK_PENALTY = 10
_LOCKSTEP_BYTES = 48
_LATTICE_WINDOW = 1 << 15


class Piece(NamedTuple):
    """A vocabulary entry, whose id is its index. Byte pieces have text of the form `<0x41>`."""

    text: str
    score: float = 0.0
    kind: int = NORMAL


def read_pieces(model_file: str) -> list[Piece]:
    """The vocabulary of a SentencePiece model that has byte fallback and leaves text as it is.

    A unigram model gives the ids that the SentencePiece library gives. A BPE model holds merge ranks instead
    of log probabilities, so its pieces are scored by Zipf's law from their ranks. Its ids then decode to the
    same text with the library, but are not always those that the library's merges choose.
    """
    with open(model_file, "rb") as file:
        model = model_format.ModelProto.FromString(file.read())
    normalizer = model.normalizer_spec
    if (
        normalizer.precompiled_charsmap
        or normalizer.remove_extra_whitespaces
        or not normalizer.add_dummy_prefix
    ):
        raise ValueError(
            f"{model_file} prepares text in another way than by putting a space before it"
        )
    pieces = [Piece(piece.piece, piece.score, piece.type) for piece in model.pieces]
    if model.trainer_spec.model_type == model_format.TrainerSpec.UNIGRAM:
        return pieces
    weights = 1 / np.arange(1, len(pieces) + 1)
    scores = np.log(weights / weights.sum()).astype(np.float32).tolist()
    return [piece._replace(score=score) for piece, score in zip(pieces, scores)]


class UnigramTokenizer:
    """Column functions that encode and decode with one vocabulary, which must have all 256 byte pieces."""

    def __init__(self, pieces: Sequence[Piece]):
        surfaces = [_piece_to_bytes(piece) for piece in pieces]
        byte_ids = {
            surfaces[i][0]: i for i, piece in enumerate(pieces) if piece.kind == BYTE
        }
        if len(byte_ids) < 256:
            raise ValueError("The vocabulary lacks the pieces for byte fallback")
        trie_entries = {
            surfaces[i]: i
            for i, piece in enumerate(pieces)
            if piece.kind in (NORMAL, USER_DEFINED)
        }
        self._trie = DoubleArrayTrie.of(trie_entries)
        self._byte_ids = np.array([byte_ids[byte] for byte in range(256)])
        self._surfaces = Ragged.of_bytes(pa.array([*surfaces, _UNKNOWN_TEXT.encode()]))
        self._opens_word = np.array(
            [*(piece.text.startswith(SPACE_MARKER) for piece in pieces), False]
        )

        # Apply the byte fallback penalty once per character, on its first byte.
        self._scores = np.array(
            [piece.score if piece.kind == NORMAL else 0 for piece in pieces], float
        )
        self._scores[self._byte_ids] = _is_utf8_start_byte(np.arange(256)) * (
            self._scores.min() - _FALLBACK_PENALTY
        )

        # If a byte bigram occurs in no piece, text can be split between its bytes without changing the result.
        self._can_cut = np.tile(_is_utf8_start_byte(np.arange(256)), 256)
        self._can_cut[
            [
                first << 8 | second
                for key in trie_entries
                for first, second in zip(key, key[1:])
            ]
        ] = False

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as piece ids. Null or empty text produces an empty array.

        Ties go to the segmentation with the longest last piece. A literal `▁` in the text is encoded as
        bytes so that it does not decode to a space. Rows are encoded independently: duplicate rows get the same
        ids, other columns are ignored, and empty input produces empty output.
        """
        return apply_in_slices(
            lambda texts: self._encode(texts).to_lists(),
            "ARRAY<INT>",
            sanitise_text(text),
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode piece ids to text. A null array produces an empty string.

        Control pieces are skipped, null and unknown ids decode to ` ⁇ `, and invalid UTF-8 becomes U+FFFD.
        """
        ids = col(ids) if isinstance(ids, str) else ids
        decoded = apply_in_slices(
            lambda id_lists: self._decode(Ragged.of_lists(id_lists)), "BINARY", ids
        )
        return make_valid_utf8(decoded.cast("string"))

    def encode_checked(self, text: Column | str) -> Column:
        """Return a struct of the encoded `ids` and a `restores` flag that is true if they round-trip to the text."""
        return apply_in_slices(
            self._encode_checked,
            "ids ARRAY<INT>, restores BOOLEAN",
            sanitise_text(text),
        )

    def _encode_checked(self, texts: pa.Array) -> pa.Array:
        ids = self._encode(texts)
        return make_struct_array(
            ids=ids.to_lists(),
            restores=pc.equal(self._decode(ids), texts.cast(pa.binary())),
        )

    def _encode(self, texts: pa.Array) -> Ragged:
        data = Ragged.of_bytes(
            pc.if_else(
                pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, "")
            )
        )
        is_boundary = np.ones(len(data.values) + 1, bool)
        is_boundary[1:-1] = self._can_cut.take(
            data.values[:-1].astype(np.uint16) << 8 | data.values[1:]
        )
        is_boundary[data.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = Ragged(data.values, boundaries).to_binary().dictionary_encode()
        segments_by_text = Ragged(
            segments.indices.to_numpy(), np.searchsorted(boundaries, data.offsets)
        )
        return segments_by_text.expanded(
            self._viterbi(Ragged.of_bytes(segments.dictionary))
        )

    def _viterbi(self, segments: Ragged) -> Ragged:
        """Return the piece ids on each segment's best path by backtracking from its end."""
        last_ids = self._best_last_pieces(segments)
        lengths = self._surfaces.sizes
        on_path = np.zeros(len(last_ids), bool)
        segment_starts = segments.offsets[:-1]
        ends = segments.offsets[1:]
        while len(ends):
            on_path[ends] = True
            ends = ends - lengths.take(last_ids.take(ends))
            segment_starts, ends = (
                segment_starts[ends > segment_starts],
                ends[ends > segment_starts],
            )
        ends = np.flatnonzero(on_path)
        return Ragged(
            last_ids.take(ends), np.searchsorted(ends, segments.offsets, side="right")
        )

    def _best_last_pieces(self, segments: Ragged) -> np.ndarray:
        """Run the Viterbi forward pass and return the last piece id of the best path to each position.

        The first `_LOCKSTEP_BYTES` are vectorised across segments. The few longer segments finish in a scalar loop.
        """
        data = segments.values
        segment_starts = segments.offsets[:-1]
        limits = segments.offsets[1:]
        best_scores = np.full(len(data) + 1, -np.inf)
        last_ids = np.zeros(len(data) + 1, np.int32)
        for offset in range(_LOCKSTEP_BYTES):
            for starts, ends, piece_ids in self._edges(
                data, segment_starts + offset, limits
            ):
                scores = self._scores.take(piece_ids) + (
                    best_scores.take(starts) if offset else 0
                )
                improved = np.flatnonzero(scores > best_scores.take(ends))
                ends = ends.take(improved)
                best_scores[ends], last_ids[ends] = scores.take(
                    improved
                ), piece_ids.take(improved)
            is_active = segment_starts + offset + 1 < limits
            segment_starts = segment_starts[is_active]
            limits = limits[is_active]

        best_scores_view = memoryview(best_scores)
        last_ids_view = memoryview(last_ids)
        remaining = expand_spans(
            segment_starts + _LOCKSTEP_BYTES, limits - segment_starts - _LOCKSTEP_BYTES
        )
        for window in np.array_split(remaining, len(remaining) // _LATTICE_WINDOW + 1):
            edges = np.hstack(
                list(
                    self._edges(
                        data,
                        window,
                        limits[np.searchsorted(limits, window, side="right")],
                    )
                )
            )
            edges = edges.take(np.argsort(edges[0], kind="stable"), axis=1)
            for start, end, piece_id, score in zip(
                *edges.tolist(), self._scores.take(edges[2]).tolist()
            ):
                if score + best_scores_view[start] > best_scores_view[end]:
                    best_scores_view[end], last_ids_view[end] = (
                        score + best_scores_view[start],
                        piece_id,
                    )
        return last_ids

    def _edges(
        self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield lattice edges from `starts` as (starts, ends, ids): trie matches by length, then fallback bytes."""
        yield from self._trie.matches(data, starts, limits)
        yield starts, starts + 1, self._byte_ids.take(data.take(starts))

    def _decode(self, ids: Ragged) -> pa.Array:
        unk_id = len(self._surfaces) - 1
        ids = ids.holding(
            np.where(
                (ids.values >= 0) & (ids.values < unk_id), ids.values, unk_id
            ).astype(np.int32)
        )
        ids = ids.where((self._surfaces.sizes > 0).take(ids.values))
        decoded = ids.expanded(self._surfaces)
        non_empty_rows = np.flatnonzero(ids.sizes)
        keep_mask = np.ones(len(decoded.values), bool)
        keep_mask[decoded.offsets[non_empty_rows]] = ~self._opens_word[
            ids.values[ids.offsets[non_empty_rows]]
        ]
        return decoded.where(keep_mask).to_binary()


def _is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


def _piece_to_bytes(piece: Piece) -> bytes:
    """Return the bytes that a piece decodes to."""
    if piece.kind == BYTE:
        return bytes.fromhex(piece.text[3:5])
    return (
        {CONTROL: "", UNKNOWN: _UNKNOWN_TEXT}
        .get(piece.kind, piece.text.replace(SPACE_MARKER, " "))
        .encode()
    )
