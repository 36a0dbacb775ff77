"""End-to-end tests for the corpus pipeline. The junk text and secret tokens are synthetic."""

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    create_documents_df,
    generate_text,
)
from tests.llm.test_tables import PASSTHROUGH_COLUMN, CONFLICTING_COLUMNS
from tickerloom.llm import queries
from tickerloom.llm.vocabulary import resolve_tokenizer_path


def write_corpus_folder(folder, documents_df, labels_df):
    documents_df.write.parquet(str(folder / "documents.parquet"))
    labels_df.write.parquet(str(folder / "labels.parquet"))
    return str(folder)


def test_packed_output_is_filtered_deduplicated_and_masked(spark, tmp_path):
    clean_docs = {id: generate_text(100 + 40 * id, seed=id) for id in range(30)}
    junk_docs = {
        id: generate_text(100, seed=id).upper().replace(" ", "!! ")
        for id in range(30, 50)
    }
    extra_docs = {
        50: clean_docs[0],
        51: clean_docs[29] + " Postscript.",
        52: f"{generate_text(90, 52)} token=made-up-1",
    }
    labels_df = spark.range(5, 45).selectExpr("id AS doc_id", "int(id < 30) AS quality")
    data_dir = write_corpus_folder(
        tmp_path,
        create_documents_df(spark, (clean_docs | junk_docs | extra_docs).items()),
        labels_df,
    )

    tokens_by_doc = {}
    for piece in corpus_pipeline.run(spark, data_dir).orderBy("piece").collect():
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.PACKING_TOKENIZER))
    decoded_docs = {
        id: tokenizer.decode(token_ids[:-1]) for id, token_ids in tokens_by_doc.items()
    }
    assert decoded_docs == clean_docs | {
        52: extra_docs[52].replace("made-up-1", "<SECRET>")
    }


def test_stages_handle_edge_cases_and_preserve_schema(spark, tmp_path):
    df = create_documents_df(
        spark, [*EDGE_CASE_DOCUMENTS, (200, "é token=made-up-value")]
    )
    df = df.selectExpr("*", "bigint(NULL) AS n_chars", "map(1, 2) AS lang")
    df = df.withColumns(
        {column: df.doc_id for column in [*CONFLICTING_COLUMNS, PASSTHROUGH_COLUMN]}
    )
    empty_labels_df = spark.range(0).selectExpr("id AS doc_id", "1 AS quality")
    data_dir = write_corpus_folder(tmp_path, df, empty_labels_df)
    input_df = queries.read_corpus(spark, data_dir)

    *filtered_dfs, packed_df = (
        stage(spark, input_df, data_dir) for _, stage in corpus_pipeline.STAGES
    )

    assert all(stage_df.dtypes == input_df.dtypes for stage_df in filtered_dfs)
    accepted, deduplicated, masked = (
        to_multiset(stage_df.select("doc_id", "text", "n_chars"))
        for stage_df in filtered_dfs
    )
    assert accepted == to_multiset(input_df.select("doc_id", "text", "n_chars"))
    assert to_multiset(
        row[:1] for row in (accepted - deduplicated).elements()
    ) == to_multiset(zip([1, 2, 3, 101, None]))
    assert (masked - accepted, masked.total()) == (
        to_multiset([(200, "é token=<SECRET>", 16)]),
        accepted.total(),
    )
    assert packed_df.filter("piece = 0").count() == accepted.total()


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    empty_labels_df = spark.range(0).selectExpr("id AS doc_id", "1 AS quality")
    data_dir = write_corpus_folder(
        tmp_path, create_documents_df(spark, []), empty_labels_df
    )
    assert corpus_pipeline.run(spark, data_dir).collect() == []
