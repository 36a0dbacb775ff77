"""Test every operator with empty input and with conflicting column names."""

import numpy as np
import pytest

from tests.llm.corpus import to_multiset
from tickerloom.llm import queries
from tickerloom.llm.embedding_dedup import link_embeddings
from tickerloom.llm.fingerprints import fingerprint_documents
from tickerloom.llm.license_scan import scan_licenses
from tickerloom.llm.packing import chunk_documents, pack_pieces
from tickerloom.llm.quality import QualityModel
from tickerloom.llm.secret_scan import SecretLedger
from tickerloom.llm.sentence_pieces import encode_documents
from tickerloom.llm.simhash import near_duplicate_groups
from tickerloom.llm.token_counts import count_tokens
from tickerloom.llm.url_filter import classify_pages, build_rule_table
from tickerloom.llm.vocabulary import resolve_tokenizer_path

CONFLICTING_COLUMNS = """
    Fingerprint tokens hashes id node root host path rule verdict digest licenses matches ids
    n_tokens n_links component_id kept vector piece start length offset sequence_id score blob spans
    value kept_0 row task place key document _salt""".split()
PASSTHROUGH_COLUMN = "odd `name`.with dots"


def model():
    return resolve_tokenizer_path(queries.PIECE_MODEL)


# Passthrough operators preserve the requested columns; fixed-schema operators ignore extra ones.
PASSTHROUGH_OPERATORS = {
    "fingerprints": fingerprint_documents,
    "licenses": scan_licenses,
    "pieces": lambda df, keep: encode_documents(df, model(), keep=keep),
    "counts": lambda df, keep: count_tokens(df, model(), keep=keep),
    "packing": lambda df, keep: pack_pieces(
        chunk_documents(df, model(), 64, 2, keep=keep), 64
    ),
    "quality": QualityModel(np.full((100, 3), 0.01, np.float32)).score,
    "secrets": lambda df, keep: SecretLedger(df.sparkSession).scan(df, keep=keep),
}
FIXED_SCHEMA_OPERATORS = {
    "urls": lambda df, keep: classify_pages(
        df, build_rule_table(df.sparkSession, block=["net/"])
    ),
    "embeddings": lambda df, keep: link_embeddings(df),
    "simhash": lambda df, keep: near_duplicate_groups(df),
}


@pytest.mark.parametrize("name", PASSTHROUGH_OPERATORS | FIXED_SCHEMA_OPERATORS)
def test_handles_empty_input_and_conflicting_columns(spark, name):
    operator = (PASSTHROUGH_OPERATORS | FIXED_SCHEMA_OPERATORS)[name]
    # The synthetic text ends with an invalid UTF-8 byte.
    base_df = spark.sql("""
        SELECT 1L AS doc_id, 1L AS page_id, 1L AS vec_id, array(1F, 2F) AS embedding,
            concat('License: MIT\\ntoken=made-up ', string(X'FF')) AS text,
            'http://www.example.net/' AS url, NULL AS html""")
    conflicting_df = base_df.withColumns(
        {column: base_df.url for column in [*CONFLICTING_COLUMNS, PASSTHROUGH_COLUMN]}
    )

    expected_df = operator(base_df, keep=["doc_id"])
    actual_df = operator(conflicting_df, keep=conflicting_df.columns)
    empty_df = operator(base_df.limit(0), keep=["doc_id"])

    assert to_multiset(actual_df.select(expected_df.columns)) == to_multiset(
        expected_df
    )
    assert (PASSTHROUGH_COLUMN in actual_df.columns) == (name in PASSTHROUGH_OPERATORS)
    assert (empty_df.dtypes, empty_df.collect()) == (expected_df.dtypes, [])
