"""Load tokenizer files and split text at boundaries that leave its tokenization unchanged."""

from __future__ import annotations

import os
from abc import ABC, abstractmethod
from collections.abc import Iterable
from functools import cached_property, partial
from itertools import pairwise
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tickerloom.llm.words import (
    EncodedWords,
    split_words,
    flatten_to_bytes,
    mark_run_starts,
)

# SentencePiece represents a space with this symbol.
SPACE_MARK = "▁"

# Tokenizer files are broadcast, and the largest public ones are a few tens of megabytes.
_MAX_FILE_BYTES = 2**27
_WORDS_PER_TEXT = 256
_IS_LETTER = np.isin(np.arange(256), list(ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?"))
_ID_LIST_TYPE = pa.list_(pa.int32())
_PROBE_TEXT = "It's  one\tprobe, \n\n of 12 café   words. "


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, defaulting to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Vocabulary(ABC):
    """A tokenizer that is serialized to the executors as its raw file contents.

    Its *pre-tokens* are words with their leading whitespace. A text's token ids are the
    concatenated ids of its pre-tokens, without BOS, EOS or padding tokens.
    """

    def __init__(self, content: bytes):
        self.content = content

    def __reduce__(self) -> tuple:
        return type(self), (self.content,)

    @abstractmethod
    def pre_tokens(self, texts: pa.Array) -> EncodedWords:
        """Split non-null texts into pre-tokens."""

    @abstractmethod
    def encode(self, pre_tokens: list[str]) -> pa.ListArray:
        """Return the token ids of each pre-token."""

    @abstractmethod
    def keeps_words_apart(self) -> bool:
        """Return False if a word's tokens can depend on adjacent words."""


class PieceVocabulary(Vocabulary):
    """A SentencePiece ``.model`` file. Pre-tokens are normalized, with space symbols as spaces."""

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.content)

    def normalise(self, texts: pa.Array) -> pa.Array:
        normalized = map(self._processor.normalize, texts.to_pylist())
        return pa.array(
            [text.replace(SPACE_MARK, " ") for text in normalized], pa.large_string()
        )

    def pre_tokens(self, texts: pa.Array) -> EncodedWords:
        return split_words(
            self.normalise(texts), lambda data: mark_run_starts(data == ord(" "))
        )

    def encode(self, pre_tokens: list[str]) -> pa.ListArray:
        # A dummy prefix word stops SentencePiece from adding or stripping a leading space.
        prefix = "a"
        num_prefix_ids = len(self._processor.encode("a"))
        prefixed = [prefix + word if word[0] == " " else word for word in pre_tokens]
        encoded = self._processor.encode(prefixed, num_threads=1)
        token_ids = [
            ids[num_prefix_ids:] if word[0] == " " else ids
            for word, ids in zip(pre_tokens, encoded)
        ]
        return pa.array(token_ids, _ID_LIST_TYPE)

    def keeps_words_apart(self) -> bool:
        pieces = map(self._processor.id_to_piece, range(self._processor.vocab_size()))
        return not any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in pieces)


class JsonVocabulary(Vocabulary):
    """A Hugging Face tokenizers ``.json`` file. Special tokens in a text encode to special ids."""

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def pre_tokens(self, texts: pa.Array) -> EncodedWords:
        return split_words(texts, self._starts_pre_token)

    def encode(self, pre_tokens: list[str]) -> pa.ListArray:
        if self._token_sizes is None:
            return self._encode_texts(pre_tokens)
        # Per-text overhead dominates the library's cost, so concatenate pre-tokens at safe
        # boundaries, then map the ids back to pre-tokens using each token's byte length.
        data, offsets = flatten_to_bytes(pa.array(pre_tokens, pa.large_string()))
        is_joined = np.append(self._starts_pre_token(data), False)[offsets]
        is_joined[::_WORDS_PER_TEXT] = False
        chunk_bounds = np.flatnonzero(~is_joined).tolist()
        ids = self._encode_texts(
            "".join(pre_tokens[start:end]) for start, end in pairwise(chunk_bounds)
        ).flatten()
        end_offsets = np.cumsum(self._token_sizes[ids.to_numpy()])
        return pa.ListArray.from_arrays(
            np.searchsorted(end_offsets, offsets, side="right"), ids
        )

    def keeps_words_apart(self) -> bool:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        probe = _PROBE_TEXT.join(
            ["", *(f"{token.content} " for token in added_tokens), ""]
        )
        words = self.pre_tokens(pa.array([probe]))
        ids_per_word = self._encode_texts(words.distinct).take(words.codes)
        return ids_per_word.flatten() == self._encode_texts([probe]).flatten()

    def _starts_pre_token(self, data: np.ndarray) -> np.ndarray:
        is_start = _mark_whitespace_starts(data)
        if self._token_sizes is not None and self._tokenizer.pre_tokenizer.use_regex:
            # The byte-level regex always splits between a letter and following punctuation.
            is_start |= _IS_LETTER[np.roll(data, 1)] & _IS_PUNCTUATION[data]
        return is_start

    def _encode_texts(self, texts: Iterable[str]) -> pa.ListArray:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        return pa.array([encode([text])[0].ids for text in texts], _ID_LIST_TYPE)

    @cached_property
    def _token_sizes(self) -> np.ndarray | None:
        """Byte length per token id, or None unless tokens are exact byte spans of the input."""
        tokenizer = self._tokenizer
        if tokenizer.normalizer is not None or not isinstance(
            tokenizer.pre_tokenizer, ByteLevel
        ):
            return None
        sizes = [
            len(tokenizer.id_to_token(token_id))
            for token_id in range(tokenizer.get_vocab_size())
        ]
        for token_id, token in tokenizer.get_added_tokens_decoder().items():
            if token.lstrip:
                return None
            sizes[token_id] = len(token.content.encode())
        return np.array(sizes)


def load_vocabulary(path: str) -> Vocabulary:
    """Load and validate a tokenizer file on the machine that submits the job."""
    file = Path(path)
    if file.stat().st_size > _MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer file.")
    vocabulary = (JsonVocabulary if file.suffix == ".json" else PieceVocabulary)(
        file.read_bytes()
    )
    if not vocabulary.keeps_words_apart():
        raise ValueError(
            f"{path} has tokens that reach across words, which is not supported."
        )
    return vocabulary


def _mark_whitespace_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces and line feeds that are guaranteed to follow non-whitespace."""
    # In UTF-8, non-ASCII whitespace is two bytes starting with C2 or three starting with E1 to E3.
    third_previous_byte = np.roll(data, 3)
    may_follow_whitespace = (np.roll(data, 1) <= ord(" ")) | (np.roll(data, 2) == 0xC2)
    may_follow_whitespace |= (third_previous_byte >= 0xE1) & (
        third_previous_byte <= 0xE3
    )
    return ((data == ord(" ")) | (data == ord("\n"))) & ~may_follow_whitespace
