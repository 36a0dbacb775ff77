"""Pipeline stages that turn raw documents into packed training sequences.

Each stage takes ``(spark, documents, data_dir)``. All but the last preserve the input columns,
regardless of their names. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickerloom.functions.sql import aliased_columns
from tickerloom.llm import queries
from tickerloom.llm.columns import as_struct
from tickerloom.llm.packing import pack_pieces
from tickerloom.llm.secret_scan import SecretLedger, redact
from tickerloom.llm.simhash import drop_near_duplicates


def keep_good_quality(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Filter out low-quality documents with a classifier trained on the labels in ``data_dir``.

    The score depends only on the text, with null treated as empty, so duplicate rows are kept or
    dropped together. If there are no labels, all documents are kept.
    """
    nested_df = documents.select(
        "text", *aliased_columns(document=as_struct(documents.columns))
    )
    scored_df = queries.quality_model(spark, data_dir).score(
        nested_df, keep=["document"]
    )
    return scored_df.filter(col("score") >= queries.MIN_QUALITY).select("document.*")


def keep_one_near_copy(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group.

    Null and empty texts form one group. Identical rows are deduplicated too.
    """
    return drop_near_duplicates(documents, queries.SIMHASH_CONFIG)


def mask_secrets(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Replace every secret with a placeholder and recompute ``n_chars`` for redacted texts.

    All rows are preserved. Rows without secrets, including those with null text, are unchanged.
    """
    return redact(
        documents, SecretLedger(spark).scan(documents), length_column="n_chars"
    )


def pack_sequences(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Tokenize all rows and return each piece with its token ids and position in a packed sequence.

    A null or empty text produces a piece containing only the EOS token.
    """
    return pack_pieces(
        queries.build_training_pieces(documents), queries.SEQUENCE_TOKENS
    )
