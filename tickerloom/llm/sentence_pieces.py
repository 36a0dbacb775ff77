"""Encode texts as SentencePiece ids with a prefix-sharing Viterbi search, and decode them.

Texts are split into words at space marks and at any other boundary that no piece can span, such as
before a comma. Each task sorts its distinct uncached words. Sorted order is a depth-first traversal
of their trie, so the forward scores for the prefix shared with the previous word are still on the
stack, and only the remaining characters need scoring.

In a unigram model any piece may follow any other. In a BPE model two pieces may be adjacent only
if the merge rules would produce that pair. Exactly one path satisfies this throughout, and it is
the one that BPE finds (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). In both
cases the ids match those of the SentencePiece library.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property, lru_cache
from itertools import pairwise
from math import inf
from sys import intern
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tickerloom.functions.sql import quoted
from tickerloom.llm.columns import text_or_empty
from tickerloom.llm.tasks import map_column
from tickerloom.llm.vocabulary import SPACE_MARK, Vocabulary, load_vocabulary
from tickerloom.llm.words import ID_TYPE, WordCache, split_words, flatten_to_bytes

_Piece = ModelProto.SentencePiece
# An out-of-vocabulary character scores this much below the lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0
_CONTINUATION_BYTES = slice(0x80, 0xC0)
_CACHED_PAIRS = 2**21
_CACHED_TAILS = 2**17

# Viterbi state for a prefix: (best score, last piece, longest suffix that starts a piece).
_Step = tuple[float, str, str]
# (piece, length, score, cache of whether it may follow each preceding piece checked so far).
_Candidate = tuple[str, int, float, dict[str, bool]]


class _Merge(NamedTuple):
    """A BPE merge's score, with the piece's first and last symbols before the merge."""

    score: float
    first: str
    last: str


def encode_documents(
    documents: DataFrame,
    model_path: str,
    *,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
    decode_again: bool = False,
) -> DataFrame:
    """Return each row's ``keep`` columns and the token ``ids`` of its full text, without a shuffle.

    ``model_path`` points to a unigram or BPE model. No BOS or EOS token is added, so null and empty
    texts produce no ids. Run time is linear in text length, even for texts without spaces.
    ``decode_again`` adds a ``decoded`` column in the same pass, equal to the output of
    :func:`decode_documents`. Duplicate rows and null ids are preserved. ``keep`` columns that
    share a name with an output column are overwritten.
    """
    codec = _broadcast_codec(documents, model_path)

    def encode_batch(texts: pa.Array) -> list:
        ids = codec.value.encode(texts)
        return [ids, codec.value.decode(ids)] if decode_again else [ids]

    output_columns = {"ids": "array<int>"} | (
        {"decoded": "string"} if decode_again else {}
    )
    return map_column(
        documents, text_or_empty(text), encode_batch, output_columns, keep
    )


def decode_documents(
    encoded_df: DataFrame,
    model_path: str,
    *,
    ids: str = "ids",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``keep`` columns and the ``text`` decoded from its token ids.

    The result is the original text after model normalisation, with U+2581 replaced by a space. A
    null or empty list decodes to an empty string. Control ids are skipped, null or out-of-range ids
    decode to the unknown piece, and invalid UTF-8 becomes U+FFFD. Duplicate rows are preserved, and
    a ``keep`` column named ``text`` is overwritten.
    """
    codec = _broadcast_codec(encoded_df, model_path)

    def decode_batch(id_lists: pa.Array) -> list:
        return [codec.value.decode(id_lists)]

    ids_expr = f"coalesce(try_cast({quoted(ids)} AS array<int>), array())"
    return map_column(encoded_df, ids_expr, decode_batch, {"text": "string"}, keep)


def _broadcast_codec(df: DataFrame, model_path: str) -> Broadcast[PieceCodec]:
    return df.sparkSession.sparkContext.broadcast(
        PieceCodec(load_vocabulary(model_path))
    )


class PieceCodec:
    """Encoder and decoder for a SentencePiece model, with a per-worker cache of encoded words."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._model = model = ModelProto.FromString(vocabulary.content)
        if model.trainer_spec.model_type not in (
            TrainerSpec.UNIGRAM,
            TrainerSpec.BPE,
        ) or any(
            piece.type in (_Piece.USER_DEFINED, _Piece.UNUSED) for piece in model.pieces
        ):
            raise ValueError(
                "Only unigram and BPE models without user-defined pieces are read."
            )
        self._is_unigram = model.trainer_spec.model_type == TrainerSpec.UNIGRAM
        self._scores: dict[str, float] = {}
        self._piece_ids: dict[str, bytes] = {}
        self._byte_ids: dict[int, bytes] = {}
        for piece_id, piece in enumerate(model.pieces):
            packed_id = piece_id.to_bytes(ID_TYPE.itemsize, "little")
            if piece.type == _Piece.NORMAL:
                piece_text = piece.piece.replace(SPACE_MARK, " ")
                self._scores[piece_text], self._piece_ids[piece_text] = (
                    piece.score,
                    packed_id,
                )
            elif piece.type == _Piece.BYTE:
                self._byte_ids[self._spelling(piece)[0]] = packed_id
            elif piece.type == _Piece.UNKNOWN:
                self._unknown_id = packed_id
        self._unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY
        self._beginnings = {
            piece[:end] for piece in self._scores for end in range(len(piece) + 1)
        }
        self._ending_pieces = lru_cache(_CACHED_TAILS)(self._find_ending_pieces)
        self._may_follow: defaultdict[str, dict[str, bool]] = defaultdict(dict)
        self._pairs_tried = 0
        self._merges = lru_cache(_CACHED_TAILS)(self._find_merges)
        self._known_words = WordCache(self.encode_words)

    def __reduce__(self) -> tuple:
        return type(self), (self._vocabulary,)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words = split_words(self._vocabulary.normalise(texts), self._starts_word)
        return words.join_ids(self._known_words.lookup(words.distinct))

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Return the packed token ids of each word, scoring each node of the words' trie once."""
        path: list[_Step] = [(0.0, "", "")]
        ids_by_word, prev_word = {}, ""
        for word in sorted(words):
            prefix_length = 0
            for char, prev_char in zip(word, prev_word):
                if char != prev_char:
                    break
                prefix_length += 1
            del path[prefix_length + 1 :]
            for _ in range(prefix_length, len(word)):
                path.append(self._next_step(word, path))
            ids_by_word[word], prev_word = self._trace_back(path), word
        return [ids_by_word[word] for word in words]

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        is_known = (ids >= 0) & (ids < len(self._spellings))
        ids = np.where(is_known, ids, int.from_bytes(self._unknown_id, "little"))
        data, offsets = flatten_to_bytes(self._spellings.take(ids))
        bounds = offsets[id_lists.offsets.to_numpy() - id_lists.offsets[0].as_py()]
        return [
            self._unmarked(data[start:end].tobytes()) for start, end in pairwise(bounds)
        ]

    def _unmarked(self, text_bytes: bytes) -> str:
        """Decode UTF-8, strip the model's leading space marks and convert the rest to spaces."""
        text = text_bytes.decode(errors="replace")
        normalizer_spec = self._model.normalizer_spec
        if normalizer_spec.remove_extra_whitespaces:
            text = text.lstrip(SPACE_MARK)
        elif normalizer_spec.add_dummy_prefix:
            text = text.removeprefix(SPACE_MARK)
        return text.replace(SPACE_MARK, " ")

    def _starts_word(self, data: np.ndarray) -> np.ndarray:
        return self._is_border[np.roll(data, 1), data]

    @cached_property
    def _is_border(self) -> np.ndarray:
        """Lookup table of whether each byte pair is a character boundary that no piece can span."""
        is_boundary = np.ones((256, 256), bool)
        is_boundary[:, _CONTINUATION_BYTES] = False
        for piece in self._scores:
            for pair in pairwise(piece.encode()):
                is_boundary[pair] = False
        if not self._byte_ids:
            # Consecutive out-of-vocabulary characters share one unknown id, so never split them.
            possible_oov_bytes = [
                byte
                for byte in range(256)
                if byte > 127 or chr(byte) not in self._scores
            ]
            is_boundary[np.ix_(possible_oov_bytes, possible_oov_bytes)] = False
        return is_boundary

    def _next_step(self, word: str, path: list[_Step]) -> _Step:
        """Return the best Viterbi state that extends ``path`` by the next character of ``word``."""
        suffix, candidates = self._ending_pieces(path[-1][2] + word[len(path) - 1])
        best = (-inf, "", suffix)
        for piece, length, score, may_follow in candidates:
            prefix_score, last_piece, _ = path[-length]
            if self._is_unigram:
                if prefix_score + score > best[0]:
                    best = (prefix_score + score, piece, suffix)
                continue
            if last_piece not in may_follow:
                self._try_pair(last_piece, piece)
            if may_follow[last_piece]:
                return prefix_score + score, piece, suffix
        return best

    def _find_ending_pieces(self, text: str) -> tuple[str, list[_Candidate]]:
        """Return the longest suffix that starts a piece, and all suffix pieces, longest first."""
        suffixes = [intern(text[start:]) for start in range(len(text) + 1)]
        candidates = [
            (
                suffix,
                len(suffix),
                self._scores.get(suffix, self._unknown_score),
                self._may_follow[suffix],
            )
            for suffix in suffixes
            if suffix in self._scores or len(suffix) == 1
        ]
        return (
            next(suffix for suffix in suffixes if suffix in self._beginnings),
            candidates,
        )

    def _try_pair(self, left: str, right: str) -> None:
        self._pairs_tried += 1
        if self._pairs_tried % _CACHED_PAIRS == 0:
            for cache in self._may_follow.values():
                cache.clear()
        self._may_follow[right][left] = self._merges_leave(left, right)

    def _merges_leave(self, left: str, right: str) -> bool:
        """Check whether BPE encodes ``left + right`` as exactly these pieces. ``left`` may be empty.

        Replays each piece's merges in score order. No merge across the boundary may take priority.
        """
        left_merges = self._merges(left)
        right_merges = self._merges(right)
        if not left or right_merges[-1].first != right:
            return right_merges[-1].first == right
        left_merges = iter(left_merges)
        right_merges = iter(right_merges)
        left_merge = next(left_merges)
        right_merge = next(right_merges)
        while True:
            boundary_score = self._scores.get(left_merge.last + right_merge.first, -inf)
            if (
                boundary_score > left_merge.score
                and boundary_score >= right_merge.score
            ):
                return False
            if left_merge.score < right_merge.score:
                right_merge = next(right_merges)
            elif left_merge.score > -inf:
                left_merge = next(left_merges)
            else:
                return True

    def _find_merges(self, piece: str) -> list[_Merge]:
        """Return the BPE merge sequence for a piece, ending with a sentinel that scores -inf."""
        symbols, merges = list(piece) or [""], []
        while not merges or merges[-1].score > -inf:
            scores = [
                self._scores.get(left + right, -inf)
                for left, right in pairwise(symbols)
            ]
            merges.append(_Merge(max(scores, default=-inf), symbols[0], symbols[-1]))
            if merges[-1].score > -inf:
                merge_index = scores.index(merges[-1].score)
                symbols[merge_index] += symbols.pop(merge_index + 1)
        return merges

    def _trace_back(self, path: list[_Step]) -> bytes:
        """Backtrack through the Viterbi path and return the packed token ids.

        Out-of-vocabulary characters use byte fallback if the model has it. Otherwise each run of
        them becomes a single unknown id.
        """
        ids, end = [], len(path) - 1
        while end:
            piece = path[end][1]
            end -= len(piece)
            if piece in self._piece_ids:
                ids.append(self._piece_ids[piece])
            elif self._byte_ids:
                ids += (self._byte_ids[byte] for byte in reversed(piece.encode()))
            elif ids[-1:] != [self._unknown_id]:
                ids.append(self._unknown_id)
        return b"".join(reversed(ids))

    @cached_property
    def _spellings(self) -> pa.Array:
        return pa.array(map(self._spelling, self._model.pieces), pa.large_binary())

    def _spelling(self, piece: _Piece) -> bytes:
        if piece.type == _Piece.BYTE:
            return bytes([int(piece.piece.strip("<>"), 16)])
        if piece.type == _Piece.UNKNOWN:
            return self._model.trainer_spec.unk_surface.encode()
        return b"" if piece.type == _Piece.CONTROL else piece.piece.encode()
