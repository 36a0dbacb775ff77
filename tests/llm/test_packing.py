"""Test that packing preserves all tokens, respects sequence capacity and needs little padding."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    create_documents_df,
    table,
)
from tickerloom.llm import queries, words
from tickerloom.llm.packing import _Encoder, assemble_sequences, pack_pieces
from tickerloom.llm.packing_plan import plan_sequences
from tickerloom.llm.vocabulary import load_vocabulary, resolve_tokenizer_path


def validate_and_count_sequences(histogram, capacity, num_groups):
    """Assert that the plan packs exactly the histogram's pieces and return its sequence count."""
    runs = plan_sequences(histogram, capacity, num_groups)
    packed_counts = Counter()
    for run in runs:
        assert run.sequences > 0
        assert 0 < sum(length * repeats for length, repeats in run.contents) <= capacity
        for length, repeats in run.contents:
            packed_counts[length] += repeats * run.sequences
    assert packed_counts == histogram
    return sum(run.sequences for run in runs)


def assert_gapless(pieces, capacity):
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    assert max(sequence_lengths.values()) <= capacity


@settings(deadline=None, derandomize=True, database=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 10**11)), st.integers(1, 40))
def test_plan_packs_all_pieces_for_any_histogram(histogram, num_groups):
    validate_and_count_sequences(histogram, 64, num_groups)


def test_configuration_packing_outperforms_best_fit_decreasing():
    # Best-fit decreasing uses 11/9 of the optimal number of sequences on this input.
    assert (
        validate_and_count_sequences(
            {510: 6000, 270: 6000, 260: 6000, 230: 12_000}, 1000, 5
        )
        == 9000
    )


def test_large_corpus_packs_close_to_lower_bound():
    lengths = np.random.default_rng(0).lognormal(6.5, 1, 50_000).astype(int) % 1024 + 1
    histogram = {
        length: 10**6 * count for length, count in Counter(lengths.tolist()).items()
    }
    assert (
        validate_and_count_sequences(histogram, 1024, 256)
        < 1.004 * 10**6 * lengths.sum() / 1024
    )


def test_edge_case_documents_round_trip_through_packing(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *((200 + n, " a" * n) for n in (1022, 1023, 1024, 2047)),
    ]
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.PACKING_TOKENIZER))
    expected = []
    for id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        split_points = range(len(token_ids) % 1024 or 1024, len(token_ids), 1024)
        for piece, (start, chunk) in enumerate(
            zip([0, *split_points], np.split(token_ids, split_points))
        ):
            expected.append(
                (id, piece, start, len(chunk), chunk.tobytes(), zlib.crc32(chunk))
            )

    packed_df = pack_pieces(
        queries.build_training_pieces(create_documents_df(spark, rows)), 1024
    )

    pieces = packed_df.collect()
    assert to_multiset(piece[:-2] for piece in pieces) == to_multiset(expected)
    assert_gapless(pieces, 1024)
    sequences = dict(assemble_sequences(packed_df).drop("offsets").collect())
    assert all(
        sequences[row.sequence_id].startswith(row.ids, 4 * row.offset) for row in pieces
    )


def test_packs_duplicate_rows_and_leaves_invalid_lengths_unassigned(spark):
    lengths = [*[3] * 3000, *[7] * 3000, None, 0, -1, 11]
    rows = pack_pieces(table(spark, zip(lengths), length=pa.int32()), 10).collect()
    assigned_rows = [row for row in rows if row.sequence_id is not None]
    assert_gapless(assigned_rows, 10)
    assert (len(rows), len(assigned_rows)) == (6004, 6000)
    assert len({row.sequence_id for row in assigned_rows}) == 3000


def test_sample_corpus_has_high_packing_efficiency(spark, sample_dir):
    pieces = queries.packed_sequences(spark, sample_dir).collect()
    assert_gapless(pieces, 1024)
    total_capacity = 1024 * len({piece.sequence_id for piece in pieces})
    assert sum(piece.length for piece in pieces) > 0.995 * total_capacity


def test_encodes_each_word_once_for_large_vocabulary(monkeypatch):
    vocabulary = load_vocabulary(resolve_tokenizer_path(queries.PACKING_TOKENIZER))
    encoded_words = []

    def fake_encode(uncached_words):
        encoded_words.extend(uncached_words)
        return pa.array([[int(word)] for word in uncached_words], pa.list_(pa.int32()))

    monkeypatch.setattr(vocabulary, "encode", fake_encode)
    encoder = _Encoder(vocabulary)
    for numbers in (range(300_000), range(300_000, 600_000), range(600_000, -1, -3)):
        text = "".join(f" {number}" for number in numbers)
        assert encoder.encode(pa.array([text])).to_pylist() == [list(numbers)]
    assert len(encoded_words) == 600_001


def test_token_ids_are_correct_after_cache_eviction(monkeypatch):
    monkeypatch.setattr(words, "_TABLE_WORDS", 16)
    monkeypatch.setattr(words, "_TABLE_CHUNKS", 2)
    path = resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    encoder = _Encoder(load_vocabulary(path))
    tokenizer = Tokenizer.from_file(path)
    for texts in [
        [""],
        *([f"the {n % 23} café {n}", "", "long" * 20] for n in range(60)),
    ]:
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(pa.array(texts)).to_pylist() == expected
