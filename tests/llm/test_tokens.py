"""Test SentencePiece encoding and token counts against the reference tokenizer libraries."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto
from tokenizers import Tokenizer
from xxhash import xxh3_64_intdigest

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    create_documents_df,
    find_plan_nodes,
    table,
)
from tickerloom.llm import queries, words
from tickerloom.llm.sentence_pieces import (
    PieceCodec,
    decode_documents,
    encode_documents,
)
from tickerloom.llm.token_counts import (
    TokenLengthTable,
    count_tokens,
    build_length_table,
)
from tickerloom.llm.vocabulary import load_vocabulary, resolve_tokenizer_path

SAMPLE_CHARACTERS = "abet ,!.'\n\r\t1é▁電🙂\x00\x1c\u00a0\u2003\u3000"
FRAGMENTS = st.sampled_from(
    [*SAMPLE_CHARACTERS, "  ", "'s", "the", "ing", "<|endoftext|>"]
)
TEXTS = st.lists(st.lists(FRAGMENTS, max_size=40).map("".join) | st.text(), min_size=1)
HYPOTHESIS_SETTINGS = settings(
    max_examples=200, deadline=None, derandomize=True, database=None
)


@pytest.fixture(scope="module")
def piece_model():
    return resolve_tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def unigram_model(tmp_path_factory):
    """Return the path to a small unigram model with random scores and no byte fallback."""
    rng, model = random.Random(0), ModelProto()
    model.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    for piece in [
        *"▁abethng",
        "▁a",
        "▁t",
        "th",
        "he",
        "the",
        "▁the",
        "in",
        "ing",
        "ab",
        "bet",
    ]:
        model.pieces.add(piece=piece, score=rng.uniform(-9, -1))
    path = tmp_path_factory.mktemp("unigram") / "unigram.model"
    path.write_bytes(model.SerializeToString())
    return str(path)


def load_reference_encoder(path):
    if path.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize(
    "name", [queries.PIECE_MODEL, "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_pre_tokenization_preserves_token_ids(name):
    path = resolve_tokenizer_path(name)
    vocabulary = load_vocabulary(path)
    encode = load_reference_encoder(path)

    @HYPOTHESIS_SETTINGS
    @given(TEXTS)
    def assert_matches_reference(texts):
        pre_tokens = vocabulary.pre_tokens(pa.array(texts))
        packed_ids = words.pack_ids(vocabulary.encode(pre_tokens.distinct))
        assert pre_tokens.join_ids(packed_ids).to_pylist() == list(map(encode, texts))

    assert_matches_reference()


@pytest.mark.parametrize("model", ["piece_model", "unigram_model"])
def test_piece_codec_matches_sentencepiece(request, model):
    path = request.getfixturevalue(model)
    codec = PieceCodec(load_vocabulary(path))
    reference = SentencePieceProcessor(model_file=path)

    @HYPOTHESIS_SETTINGS
    @given(TEXTS)
    def assert_matches_reference(texts):
        ids = codec.encode(pa.array(texts))
        assert ids.to_pylist() == reference.encode(texts)
        assert codec.decode(ids) == list(map(reference.decode, ids.to_pylist()))

    assert_matches_reference()


def test_shared_prefixes_are_scored_once(piece_model, monkeypatch):
    codec = PieceCodec(load_vocabulary(piece_model))
    scored_prefixes = []
    original_next_step = codec._next_step

    def spy_next_step(word, path):
        scored_prefixes.append(word[: len(path)])
        return original_next_step(word, path)

    monkeypatch.setattr(codec, "_next_step", spy_next_step)
    input_words = [" interest", " in", " internet", " interesting", " other", " intern"]
    codec.encode_words(input_words)
    assert scored_prefixes == sorted(
        {word[: end + 1] for word in input_words for end in range(len(word))}
    )


def test_edge_case_documents_match_reference_and_round_trip(spark, piece_model):
    encoded_df = encode_documents(
        create_documents_df(spark, EDGE_CASE_DOCUMENTS), piece_model
    )
    decoded_df = decode_documents(encoded_df, piece_model, keep=encoded_df.columns)
    encode = load_reference_encoder(piece_model)
    assert to_multiset(decoded_df) == to_multiset(
        (doc_id, encode(text or ""), text or "") for doc_id, text in EDGE_CASE_DOCUMENTS
    )
    assert find_plan_nodes(decoded_df, "Exchange") == []


def test_decode_handles_null_special_and_invalid_ids(spark, piece_model):
    invalid_byte_id = SentencePieceProcessor(model_file=piece_model).piece_to_id(
        "<0xFF>"
    )
    rows = enumerate([None, [], [1, 2], [None, -1, 2**40], [invalid_byte_id]])
    encoded_df = table(spark, rows, doc_id=pa.int64(), ids=pa.list_(pa.int64()))
    decoded_texts = dict(decode_documents(encoded_df, piece_model).collect())
    assert decoded_texts == {0: "", 1: "", 2: "", 3: " ⁇ " * 3, 4: "\ufffd"}


def test_rejects_model_with_pieces_spanning_words(unigram_model, tmp_path):
    model = ModelProto.FromString(load_vocabulary(unigram_model).content)
    model.pieces.add(piece="a▁b", score=-1)
    (tmp_path / "spanning.model").write_bytes(model.SerializeToString())
    with pytest.raises(ValueError, match="across words"):
        load_vocabulary(str(tmp_path / "spanning.model"))


@pytest.mark.parametrize("count", [0, 1, 5000])
def test_length_table_lookup_handles_present_and_missing_keys(count):
    # Use multiples of 64 to force hash collisions.
    keys = (np.random.default_rng(0).permutation(10_000) - 5000) * 64
    lengths = np.arange(len(keys))
    actual_lengths = TokenLengthTable(keys[:count], lengths[:count]).lookup(keys)
    assert actual_lengths.tolist() == np.where(lengths < count, lengths, -1).tolist()


def test_word_cache_computes_each_word_once_until_full(monkeypatch):
    monkeypatch.setattr(words, "_CACHED_WORDS", 3)
    computed_words = []
    cache = words.WordCache(
        lambda misses: computed_words.extend(misses) or map(len, misses)
    )
    results = [
        cache.lookup(batch.split()) for batch in ("a bb", "bb ccc", "a dddd", "bb")
    ]
    assert results == [[1, 2], [2, 3], [1, 4], [2]]
    assert computed_words == ["a", "bb", "ccc", "dddd", "bb"]


@pytest.mark.parametrize(
    ("name", "size"),
    [(queries.PIECE_MODEL, 0), (queries.PIECE_MODEL, 50), ("byte_bpe_50k.json", 50)],
)
def test_token_counts_are_exact_for_any_length_table_size(spark, name, size):
    path = resolve_tokenizer_path(name)
    documents_df = create_documents_df(spark, EDGE_CASE_DOCUMENTS)
    counts_df = count_tokens(
        documents_df, path, build_length_table(documents_df, path, size)
    )
    encode = load_reference_encoder(path)
    texts = [(doc_id, text or "") for doc_id, text in EDGE_CASE_DOCUMENTS]
    assert to_multiset(counts_df) == to_multiset(
        (doc_id, len(text.encode()), len(encode(text))) for doc_id, text in texts
    )
    assert find_plan_nodes(counts_df, "Exchange") == []


def test_length_table_keeps_most_frequent_words_within_size_limit(spark):
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    texts = [
        " often" * 50 + " usually" * 30 + f" only{letter}" * 3 for letter in "abcdefgh"
    ]
    documents_df = create_documents_df(spark, enumerate(texts)).repartition(8)
    distinct_words = [
        " often",
        " usually",
        *(f" only{letter}" for letter in "abcdefgh"),
    ]
    hashes = np.array(
        [xxh3_64_intdigest(word.encode()) for word in distinct_words], np.uint64
    )

    is_in_table = (
        build_length_table(documents_df, path, size=4).lookup(hashes.view(np.int64)) > 0
    )

    assert is_in_table[:2].all()
    assert is_in_table.sum() <= 4


def test_sample_corpus_token_counts_and_ids_match_reference(
    spark, sample_dir, piece_model
):
    encode = load_reference_encoder(piece_model)
    expected_ids = {
        row.doc_id: encode(row.text)
        for row in queries.read_corpus(spark, sample_dir).collect()
    }
    counts_df = queries.token_counts(spark, sample_dir).drop("n_bytes")
    assert to_multiset(counts_df) == to_multiset(
        (doc_id, len(ids), len(ids) > 4096) for doc_id, ids in expected_ids.items()
    )
    encoded_df = queries.sentence_piece_ids(spark, sample_dir).select(
        "doc_id", "ids", "round_trip"
    )
    assert to_multiset(encoded_df) == to_multiset(
        (doc_id, ids, True) for doc_id, ids in expected_ids.items()
    )
