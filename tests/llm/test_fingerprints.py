"""Test winnowing against a reference implementation and verify its match guarantee."""

from functools import reduce

import pytest
import regex
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    create_documents_df,
    find_plan_nodes,
    generate_text,
)
from tickerloom.llm.fingerprints import (
    CHARACTER_PATTERN,
    WinnowingConfig,
    fingerprint_documents,
    locate_passages,
    jaccard_similarity,
)


def reference_winnowing(text, scheme):
    def update_hash(acc, token):
        return (acc << 1 | acc >> 63) % 2**64 ^ xxh64_intdigest(token.encode(), 42)

    def sliding_windows(items, width):
        return [
            items[i : i + width] for i in range(max(len(items) - width + 1, 1)) if items
        ]

    tokens = regex.findall(scheme.token, (text or "").lower())
    unsigned = (
        reduce(update_hash, ngram, 0) for ngram in sliding_windows(tokens, scheme.gram)
    )
    hashes = [(value + 2**63) % 2**64 - 2**63 for value in unsigned]
    windows = sliding_windows(range(len(hashes)), scheme.window)
    min_positions = {
        min(reversed(window), key=hashes.__getitem__) for window in windows
    }
    return [(hashes[position], position) for position in sorted(min_positions)]


@pytest.mark.parametrize(
    "scheme",
    [
        WinnowingConfig(),
        WinnowingConfig(1, 1),
        WinnowingConfig(64, 7),
        WinnowingConfig(3, 5, CHARACTER_PATTERN),
    ],
)
def test_fingerprints_match_reference_winnowing(spark, scheme):
    actual_df = fingerprint_documents(
        create_documents_df(spark, EDGE_CASE_DOCUMENTS), scheme
    )
    assert to_multiset(actual_df) == to_multiset(
        (id, reference_winnowing(text, scheme)) for id, text in EDGE_CASE_DOCUMENTS
    )


def test_breaks_ties_by_rightmost_ngram(spark):
    (row,) = fingerprint_documents(
        create_documents_df(spark, [(1, "same " * 10)])
    ).collect()
    assert [entry.position for entry in row.fingerprint] == [3, 4, 5]


def test_locates_all_shared_passages_of_guaranteed_length(spark):
    def make_passage(passage_id):
        return " ".join(f"p{passage_id}w{position}" for position in range(8))

    sources = [
        (n, f"{generate_text(n, seed=n)} {make_passage(n)} {generate_text(9, seed=-n)}")
        for n in range(1, 41)
    ]
    copies = [
        (100 + n, f"{generate_text(7, seed=100 + n)} {make_passage(n).upper()}!")
        for n in range(1, 41)
    ]

    matches = locate_passages(
        fingerprint_documents(create_documents_df(spark, sources + copies))
    ).collect()

    offsets = {
        (row.doc_id, row.source_id, row.source_position - row.position)
        for row in matches
    }
    assert offsets == {(100 + n, n, n - 7) for n in range(1, 41)}


def test_jaccard_similarity_is_fraction_of_shared_hashes(spark):
    base = generate_text(300, seed=1)
    texts = [
        base,
        base[:900] + generate_text(150, seed=2),
        generate_text(300, seed=3),
        None,
    ]
    df = create_documents_df(spark, enumerate(texts))
    df = df.selectExpr("*", f"IF(doc_id < 3, '{base}', '') AS base")
    df = fingerprint_documents(df, keep=df.columns, into="own")
    df = fingerprint_documents(df, keep=df.columns, text="base", into="other")

    left, right = (
        {hash for hash, _ in reference_winnowing(text, WinnowingConfig())}
        for text in texts[:2]
    )
    similarities = dict(
        df.selectExpr("doc_id", jaccard_similarity("own", "other")).collect()
    )
    assert similarities == {0: 1, 1: len(left & right) / len(left | right), 2: 0, 3: 1}


def test_fingerprinting_uses_no_python_udfs_or_shuffles(spark):
    documents_df = spark.range(9).selectExpr("id AS doc_id", "string(id) AS text")
    assert (
        find_plan_nodes(fingerprint_documents(documents_df), "Exchange|Python|Arrow")
        == []
    )
