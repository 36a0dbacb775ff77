"""Compute exact token counts with a two-tier lookup of pre-token lengths.

A few hundred thousand distinct words make up most of a corpus. Their lengths in tokens are
broadcast in a compact hash table. Other words are encoded on demand and cached per worker. Counting
is therefore map-only: no texts or pre-tokens are shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from tickerloom.functions.sql import aliased_columns
from tickerloom.llm.columns import text_or_empty
from tickerloom.llm.tasks import Batches, map_column, map_slices
from tickerloom.llm.vocabulary import Vocabulary, load_vocabulary
from tickerloom.llm.words import WordCache
from tickerloom.session import ScratchSpace

_MAX_TABLE_WORDS = 2**22
_ABSENT = -1
# Ranks words into at most 2^15 buckets: by frequency, in steps of 9%, and then by hash.
_FREQUENCY_BUCKET = "int(8 * log2(sum(uses))) * 64 + pmod(key, 64)"


class TokenLengthTable:
    """Open-addressing hash table from 64-bit pre-token hash to token count, at 12 bytes per slot."""

    def __init__(self, keys: np.ndarray, lengths: np.ndarray):
        capacity = 1 << (2 * len(keys) - 1).bit_length()
        self._keys = np.zeros(capacity, np.int64)
        self._lengths = np.full(capacity, _ABSENT, np.int32)
        slots = keys % capacity
        while len(keys):
            is_free = self._lengths[slots] == _ABSENT
            self._keys[slots[is_free]] = keys[is_free]
            is_inserted = self._keys[slots] == keys
            self._lengths[slots[is_inserted]] = lengths[is_inserted]
            keys = keys[~is_inserted]
            lengths = lengths[~is_inserted]
            slots = (slots[~is_inserted] + 1) % capacity

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """Return the length in tokens for each key, or -1 if the key is missing."""
        slots = keys % len(self._keys)
        pending = np.arange(len(keys))
        while len(pending):
            probe_slots = slots[pending]
            pending = pending[
                (self._lengths[probe_slots] != _ABSENT)
                & (self._keys[probe_slots] != keys[pending])
            ]
            slots[pending] = (slots[pending] + 1) % len(self._keys)
        return self._lengths[slots]


def build_length_table(
    documents: DataFrame, tokenizer_path: str, size: int = 2**16, *, text: str = "text"
) -> TokenLengthTable:
    """Build a lookup table of up to ``size`` most frequent pre-tokens in one pass over the documents.

    Each task keeps a bounded counter and emits only its local top ``size`` words, as hashes. A word
    near the cutoff may be missed, which affects performance but not the token counts.
    """
    if not 0 <= size <= _MAX_TABLE_WORDS:
        raise ValueError(
            f"A broadcast table holds up to {_MAX_TABLE_WORDS} pre-tokens."
        )
    broadcast_vocabulary = documents.sparkSession.sparkContext.broadcast(
        load_vocabulary(tokenizer_path)
    )

    def count_top_words(batches: Batches) -> Batches:
        word_counts: Counter[str] = Counter()
        for batch in batches:
            words = broadcast_vocabulary.value.pre_tokens(batch["text"])
            word_counts.update(
                dict(zip(words.distinct, np.bincount(words.codes).tolist()))
            )
            if len(word_counts) > 4 * size:
                word_counts = Counter(dict(word_counts.most_common(2 * size)))
        top_words = [word for word, _ in word_counts.most_common(size)]
        if top_words:
            lengths = _lengths(broadcast_vocabulary.value, top_words)
            frequencies = [word_counts[word] for word in top_words]
            yield pa.record_batch(
                {"key": _hash_words(top_words), "length": lengths, "uses": frequencies}
            )

    texts_df = documents.select(*aliased_columns(text=text_or_empty(text)))
    partial_counts_df = map_slices(
        texts_df, count_top_words, "key bigint, length bigint, uses bigint"
    )
    most_frequent = _select_most_frequent(partial_counts_df, size)
    return TokenLengthTable(
        most_frequent["key"].to_numpy(), most_frequent["length"].to_numpy()
    )


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    length_table: TokenLengthTable | None = None,
    *,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``keep`` columns, UTF-8 size ``n_bytes`` and token count ``n_tokens``.

    The count matches the tokenizer library's output for the full text, without BOS or EOS tokens,
    truncation or padding. Null and empty texts count as 0. Duplicate rows and null ids are
    preserved. ``keep`` columns that share a name with an output column are overwritten. To skip
    the pass that builds the lookup table, supply a ``length_table`` built from a similar corpus
    with the same tokenizer.
    """
    table = length_table or build_length_table(documents, tokenizer_path, text=text)
    counter = _TokenCounter(load_vocabulary(tokenizer_path), table)
    broadcast_counter = documents.sparkSession.sparkContext.broadcast(counter)

    def count_batch(texts: pa.Array) -> list:
        return [
            pc.binary_length(texts).cast(pa.int64()),
            broadcast_counter.value.count(texts),
        ]

    output_columns = {"n_bytes": "bigint", "n_tokens": "bigint"}
    return map_column(documents, text_or_empty(text), count_batch, output_columns, keep)


class _TokenCounter:
    """Counts tokens with the length table, encoding and caching any words missing from it.

    Workers reuse broadcast values across tasks, so the cache persists between tasks too.
    """

    def __init__(self, vocabulary: Vocabulary, length_table: TokenLengthTable):
        self._vocabulary = vocabulary
        self._frequent = length_table

    @cached_property
    def _misses(self) -> WordCache[int]:
        return WordCache(lambda words: _lengths(self._vocabulary, words))

    def count(self, texts: pa.Array) -> np.ndarray:
        words = self._vocabulary.pre_tokens(texts)
        lengths = self._frequent.lookup(_hash_words(words.distinct))
        miss_indices = np.flatnonzero(lengths == _ABSENT)
        lengths[miss_indices] = self._misses.lookup(
            [words.distinct[index] for index in miss_indices.tolist()]
        )
        return words.totals(lengths)


def _select_most_frequent(partial_counts_df: DataFrame, size: int) -> pa.Table:
    """Collect the highest frequency buckets that together contain at most ``size`` words.

    The cutoff comes from a histogram, because a sort with a limit would send every partition's top
    rows to a single task.
    """
    with ScratchSpace(partial_counts_df.sparkSession) as scratch:
        bucketed_df = partial_counts_df.groupBy("key", "length").agg(
            *aliased_columns(level=_FREQUENCY_BUCKET)
        )
        bucketed_df = scratch.materialize(bucketed_df, "word-levels")
        histogram = dict(
            sorted(bucketed_df.groupBy("level").count().collect(), reverse=True)
        )
        excluded_buckets = (
            bucket
            for bucket, total in zip(histogram, accumulate(histogram.values()))
            if total > size
        )
        return bucketed_df.filter(f"level > {next(excluded_buckets, -1)}").toArrow()


def _lengths(vocabulary: Vocabulary, words: list[str]) -> list[int]:
    return vocabulary.encode(words).value_lengths().to_numpy().tolist()


def _hash_words(words: Sequence[str]) -> np.ndarray:
    hashes = map(xxh3_64_intdigest, map(str.encode, words))
    return np.fromiter(hashes, np.uint64, len(words)).view(np.int64)
