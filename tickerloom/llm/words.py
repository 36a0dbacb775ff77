"""Split a batch of texts into dictionary-encoded words, so each distinct word is processed once."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Token ids are serialized as little-endian 32-bit integers.
ID_TYPE = np.dtype("<i4")

_CACHED_WORDS = 2**19
_CACHED_LENGTH = 40
# This many entries use less memory in an Arrow table than half as many in a dict.
_TABLE_WORDS = 2**20
_TABLE_CHUNKS = 128


@dataclass(frozen=True)
class EncodedWords:
    """The dictionary-encoded words of a batch of texts.

    Text ``i`` consists of ``distinct[code]`` for each code in ``codes[bounds[i]:bounds[i + 1]]``.
    """

    dictionary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @cached_property
    def distinct(self) -> list[str]:
        """The words in ``dictionary`` as a Python list."""
        return self.dictionary.to_numpy(zero_copy_only=False).tolist()

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum the word values of each text, given one integer per distinct word."""
        prefix_sums = np.cumulative_sum(
            word_values[self.codes], dtype=np.int64, include_initial=True
        )
        return np.diff(prefix_sums[self.bounds])

    def join_ids(self, packed_ids: Sequence[bytes] | pa.Array) -> pa.ListArray:
        """Assemble each text's token ids from the packed ids of each distinct word."""
        data, offsets = flatten_to_bytes(
            pa.array(packed_ids, pa.large_binary()).take(self.codes)
        )
        bounds = (offsets[self.bounds] // ID_TYPE.itemsize).astype(np.int32)
        return pa.ListArray.from_arrays(bounds, data.view(ID_TYPE))


def pack_ids(id_lists: pa.ListArray) -> list[bytes]:
    """Serialize each list of token ids to bytes."""
    data = id_lists.values.to_numpy().tobytes()
    byte_offsets = id_lists.offsets.to_numpy().astype(np.int64) * ID_TYPE.itemsize
    return [data[start:end] for start, end in pairwise(byte_offsets.tolist())]


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and their start offsets plus the end offset."""
    binary_array = texts.cast(pa.large_binary())
    _, offsets, data = binary_array.buffers()
    bounds = np.frombuffer(
        offsets, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def split_words(
    texts: pa.Array, mark_word_starts: Callable[[np.ndarray], np.ndarray]
) -> EncodedWords:
    """Split texts before each byte flagged by ``mark_word_starts``. No bytes are dropped."""
    data, offsets = flatten_to_bytes(texts)
    is_boundary = np.append(mark_word_starts(data), True)
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
    encoded = pa.Array.from_buffers(
        pa.large_string(), len(word_offsets) - 1, buffers
    ).dictionary_encode()
    return EncodedWords(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(word_offsets, offsets),
    )


def mark_run_starts(mask: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of True values."""
    return mask & ~np.roll(mask, 1)


class WordCache[Value]:
    """A cache of one value per short word, cleared when it reaches about half a million entries."""

    def __init__(self, compute: Callable[[list[str]], Iterable[Value]]):
        self._compute = compute
        self._known: dict[str, Value] = {}

    def lookup(self, words: Sequence[str]) -> list[Value]:
        """Return the values of distinct words, computing all cache misses in one call."""
        values = list(map(self._known.get, words))
        miss_indices = [index for index, value in enumerate(values) if value is None]
        if len(self._known) + len(miss_indices) > _CACHED_WORDS:
            self._known.clear()
        if miss_indices:
            uncached_words = [words[index] for index in miss_indices]
            for index, word, value in zip(
                miss_indices, uncached_words, self._compute(uncached_words), strict=True
            ):
                values[index] = value
                if len(word) <= _CACHED_LENGTH:
                    self._known[word] = value
        return values


class TokenIdCache:
    """A cache of packed ids for about a million short words, with no Python object per entry.

    When full, it evicts the newer half, since frequent words tend to be seen first.
    """

    def __init__(self, encode: Callable[[list[str]], pa.ListArray]):
        self._encode = encode
        self._known = pa.schema(
            {"word": pa.large_string(), "ids": pa.large_binary()}
        ).empty_table()

    def lookup(self, words: pa.Array) -> pa.Array:
        """Return the packed ids of distinct words, encoding all cache misses in one call."""
        indices = pc.index_in(self._known["word"], value_set=words)
        hit_indices = indices.drop_null().to_numpy()
        cached_ids = self._known["ids"].filter(indices.is_valid()).chunks
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        uncached_words = words.take(miss_indices)
        texts = uncached_words.to_numpy(zero_copy_only=False).tolist()
        new_ids = pa.array(
            pack_ids(self._encode(texts)) if texts else [], pa.large_binary()
        )
        self._remember(pa.table({"word": uncached_words, "ids": new_ids}))
        order = np.empty(len(words), np.int64)
        order[np.concatenate([hit_indices, miss_indices])] = np.arange(len(words))
        return pa.concat_arrays([*cached_ids, new_ids]).take(order)

    def _remember(self, entries: pa.Table) -> None:
        cacheable = entries.filter(
            pc.less_equal(pc.utf8_length(entries["word"]), _CACHED_LENGTH)
        )
        is_full = len(self._known) + len(cacheable) > _TABLE_WORDS
        retained = self._known[: _TABLE_WORDS // 2] if is_full else self._known
        self._known = pa.concat_tables([retained, cacheable])
        if self._known["word"].num_chunks > _TABLE_CHUNKS:
            self._known = self._known.combine_chunks()
