"""Extract structural, bag-of-words and metadata features for the quality classifier."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tickerloom.llm.words import EncodedWords, split_words, mark_run_starts

# Word types whose relative frequencies distinguish prose from lists, markup, all-caps text and
# noise. Each word includes its leading whitespace.
_WORD_TYPE_PATTERNS = {
    "capitals": r"\p{Lu}\p{Lu}",
    "capitalised": r"^\s*\p{Lu}",
    "digits": r"\p{N}",
    "no letters": r"^\P{L}*$",
    "symbols": r"[^\p{L}\p{M}\p{N}\s.,;:!?'\"()-]",
    "piled punctuation": r"[\p{P}\p{S}]{2}",
    "ends a sentence": r"[.!?]$",
    "ends a clause": r"[,;:]$",
    "starts a line": r"\n",
    "short": r"^\s*\S{1,3}$",
    "long": r"\S{16}",
}
# Three additional ratios: consecutive repeated words, distinct words, and the most frequent word.
_NUM_STATISTICS = len(_WORD_TYPE_PATTERNS) + 3
# Each statistic is encoded as piecewise-linear ramps so that its effect can be non-linear.
_NUM_RAMPS = 4
# The bias term and ramps come first. Hashed words and metadata share the remaining indices.
NUM_DENSE_FEATURES = 1 + _NUM_STATISTICS * _NUM_RAMPS


class SparseFeatures(NamedTuple):
    """CSR features: row ``i`` spans ``bounds[i]:bounds[i + 1]`` of ``indices`` and ``values``."""

    bounds: np.ndarray
    indices: np.ndarray
    values: np.ndarray

    @classmethod
    def from_lists(cls, indices: pa.ListArray, values: pa.ListArray) -> SparseFeatures:
        bounds = indices.offsets.to_numpy()
        return cls(
            bounds - bounds[0],
            indices.flatten().to_numpy(),
            values.flatten().to_numpy(),
        )

    def to_lists(self) -> list[pa.ListArray]:
        return [
            pa.ListArray.from_arrays(self.bounds, flat)
            for flat in (self.indices, self.values)
        ]


def extract_features(documents: pa.StructArray, dimensions: int) -> SparseFeatures:
    """Extract features from each document's full ``text`` and ``metadata`` (a list of hashes).

    Word features are the square root of the relative term frequency, so their L2 norm does not
    depend on document length.
    """
    words = split_words(
        documents.field("text"), lambda data: mark_run_starts(data <= ord(" "))
    )
    hashes = (
        xxh3_64_intdigest(word.lstrip().lower().encode()) >> 1
        for word in words.distinct
    )
    hashed_indices = _hashed_feature_indices(np.fromiter(hashes, np.int64), dimensions)[
        words.codes
    ]

    doc_indices = np.arange(len(documents))
    doc_lengths = np.diff(words.bounds)
    doc_term_keys = np.repeat(doc_indices, doc_lengths) * dimensions + hashed_indices
    unique_keys, term_counts = np.unique(doc_term_keys, return_counts=True)
    term_rows, term_indices = np.divmod(unique_keys, dimensions)
    repeated_word_rows = (
        doc_term_keys[1:][doc_term_keys[1:] == doc_term_keys[:-1]] // dimensions
    )
    max_term_counts = np.zeros(len(documents), np.int64)
    np.maximum.at(max_term_counts, term_rows, term_counts)
    counts = [
        *_count_word_types(words),
        np.bincount(repeated_word_rows, minlength=len(documents)),
        np.bincount(term_rows, minlength=len(documents)),
        max_term_counts,
    ]
    dense = _encode_ramp_features(
        np.stack(counts, axis=1) / doc_lengths.clip(1)[:, None]
    )

    metadata = documents.field("metadata")
    metadata_rows = np.repeat(doc_indices, metadata.value_lengths().to_numpy())
    coo_blocks = [
        (*np.indices(dense.shape).reshape(2, -1), dense.ravel()),
        (term_rows, term_indices, np.sqrt(term_counts / doc_lengths[term_rows])),
        (
            metadata_rows,
            _hashed_feature_indices(metadata.flatten().to_numpy(), dimensions),
            np.ones(len(metadata_rows)),
        ),
    ]
    rows, indices, values = map(np.concatenate, zip(*coo_blocks))
    order = np.argsort(rows, kind="stable")
    bounds = np.cumulative_sum(np.bincount(rows), dtype=np.int32, include_initial=True)
    return SparseFeatures(
        bounds, indices[order].astype(np.int32), values[order].astype(np.float32)
    )


def _hashed_feature_indices(hashes: np.ndarray, dimensions: int) -> np.ndarray:
    return NUM_DENSE_FEATURES + hashes % (dimensions - NUM_DENSE_FEATURES)


def _count_word_types(words: EncodedWords) -> list[np.ndarray]:
    distinct = pa.array(words.distinct, pa.large_string())
    type_masks = (
        pc.match_substring_regex(distinct, pattern)
        for pattern in _WORD_TYPE_PATTERNS.values()
    )
    return [words.totals(mask.to_numpy(zero_copy_only=False)) for mask in type_masks]


def _encode_ramp_features(ratios: np.ndarray) -> np.ndarray:
    """Encode each ratio as consecutive ramps from 0 to 1, and prepend a bias column of ones."""
    ramps = (_NUM_RAMPS * np.sqrt(ratios)[:, :, None] - np.arange(_NUM_RAMPS)).clip(
        0, 1
    )
    return np.insert(ramps.reshape(len(ratios), -1), 0, 1, axis=1)
