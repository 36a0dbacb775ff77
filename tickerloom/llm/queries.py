"""Queries that run each operator with its production settings, given ``(spark, data_dir)``.

``data_dir`` contains ``documents``, ``labels``, ``pages`` and ``embeddings`` as ``NAME.parquet``.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tickerloom.functions.sql import literal, literals
from tickerloom.llm.columns import text_or_empty
from tickerloom.llm.embedding_dedup import link_embeddings
from tickerloom.llm.license_scan import scan_licenses
from tickerloom.llm.packing import chunk_documents, pack_pieces
from tickerloom.llm.quality import QualityModel, fit_quality_model
from tickerloom.llm.secret_scan import BASE_RULES, DEFAULT_RULES, SecretLedger
from tickerloom.llm.sentence_pieces import encode_documents
from tickerloom.llm.simhash import SimHash, near_duplicate_groups
from tickerloom.llm.token_counts import count_tokens
from tickerloom.llm.url_filter import classify_pages, build_rule_table
from tickerloom.llm.vocabulary import resolve_tokenizer_path

BLOCKED_URLS = ("net/", "example.com/de/")
ALLOWED_URLS = ("example.net/en/", "org/fr/")
MIN_COSINE = 0.95
MIN_QUALITY = 0.3
SIMHASH_CONFIG = SimHash(shingle=3, radius=2)

PIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
PACKING_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2

# Hold out 20% of the documents from training to evaluate the classifier.
_IS_HELD_OUT = "coalesce(crc32(string(doc_id)) % 5 = 0, false)"
# Derive metadata only from the text, so source and language names cannot bias the score.
_QUALITY_METADATA = (
    "int(log2(1 + length(coalesce(text, ''))))",
    "coalesce(octet_length(text) > length(text), false)",
)


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by the rule matching its URL or an alias."""
    rules_df = build_rule_table(spark, block=BLOCKED_URLS, allow=ALLOWED_URLS)
    return classify_pages(read_corpus(spark, data_dir, "pages"), rules_df)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document, with their match spans."""
    return scan_licenses(read_corpus(spark, data_dir))


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token ids and whether they decode back to the exact original text."""
    model_path = resolve_tokenizer_path(PIECE_MODEL)
    documents = read_corpus(spark, data_dir).selectExpr(
        "doc_id", "text", f"sha2({text_or_empty('text')}, 256) AS original"
    )
    encoded_df = encode_documents(
        documents, model_path, keep=["doc_id", "original"], decode_again=True
    )
    return encoded_df.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "ids",
        "sha2(decoded, 256) AS decoded_sha256",
        "decoded_sha256 = original AS round_trip",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count, group, and group representative flag."""
    return link_embeddings(read_corpus(spark, data_dir, "embeddings"), MIN_COSINE)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window."""
    counts_df = count_tokens(
        read_corpus(spark, data_dir), resolve_tokenizer_path(PIECE_MODEL)
    )
    return counts_df.selectExpr("*", f"n_tokens > {CONTEXT_TOKENS} AS over_limit")


def build_training_pieces(documents: DataFrame) -> DataFrame:
    """Split documents into pieces that fit a sequence, with token ``ids`` and their checksum."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER)
    pieces_df = chunk_documents(
        documents, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pieces_df.selectExpr("*", "crc32(ids) AS ids_crc32")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document piece to a training sequence and offset."""
    return pack_pieces(
        build_training_pieces(read_corpus(spark, data_dir)).drop("ids"), SEQUENCE_TOKENS
    )


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality classifier on the labelled documents, excluding the holdout set."""
    train_labels_df = read_corpus(spark, data_dir, "labels").filter(
        f"NOT {_IS_HELD_OUT}"
    )
    return fit_quality_model(
        read_corpus(spark, data_dir), train_labels_df, metadata=_QUALITY_METADATA
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of high quality and whether it meets the threshold."""
    scores_df = quality_model(spark, data_dir).score(read_corpus(spark, data_dir))
    return scores_df.selectExpr(
        "doc_id",
        f"{_IS_HELD_OUT} AS held_out",
        "score",
        f"int(score >= {MIN_QUALITY}D) AS predicted",
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    return near_duplicate_groups(
        read_corpus(spark, data_dir), SIMHASH_CONFIG
    ).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all secret spans per document, plus counts and a digest for the three base rules.

    Base rule spans cover the whole match, so an assignment's span starts at the variable name.
    """
    base_kinds = [rule.kind for rule in BASE_RULES]
    rules = [replace(rule, whole_match=rule in BASE_RULES) for rule in DEFAULT_RULES]

    def serialize_spans(spans_expr: str) -> str:
        formatted_expr = f"transform({spans_expr}, hit -> concat_ws(':', hit.kind, hit.start, hit.end))"
        return f"array_join({formatted_expr}, ',')"

    base_spans_expr = f"filter(spans, hit -> hit.kind IN ({literals(base_kinds)}))"
    return (
        SecretLedger(spark)
        .scan(read_corpus(spark, data_dir), rules)
        .selectExpr(
            "doc_id",
            *(
                f"bigint(size(filter(spans, hit -> hit.kind = {literal(k)}))) AS n_{k}"
                for k in base_kinds
            ),
            f"sha2({serialize_spans(base_spans_expr)}, 256) AS base_sha256",
            f"{serialize_spans('spans')} AS spans",
        )
    )
