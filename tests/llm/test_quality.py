"""Test the factorization machine's prediction formula, training and held-out accuracy."""

import itertools

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    create_documents_df,
    find_plan_nodes,
    generate_text,
    table,
)
from tickerloom.llm import quality, queries
from tickerloom.llm.quality import QualityModel, fit_quality_model, predict
from tickerloom.llm.quality_features import SparseFeatures


def labels(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), quality=pa.int32())


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return queries.quality_model(spark, sample_dir)


def test_sum_of_squares_identity_matches_explicit_pairwise_interactions():
    rng = np.random.default_rng(0)
    parameters = rng.normal(0, 0.3, (20, 5))
    values = rng.random(7)
    active_params = parameters[:7]
    pairs = itertools.combinations(zip(active_params[:, 1:], values), 2)
    logit = active_params[:, 0] @ values + sum(
        v_i @ v_j * x_i * x_j for (v_i, x_i), (v_j, x_j) in pairs
    )
    probabilities = predict(
        parameters, SparseFeatures(np.array([0, 7]), np.arange(7), values)
    )
    assert probabilities == pytest.approx([1 / (1 + np.exp(-logit))])


def test_sharded_training_learns_nonlinear_interaction(spark, monkeypatch):
    monkeypatch.setattr(quality, "_EXAMPLES_PER_SHARD", 100)
    df = spark.range(400).selectExpr(
        "id AS doc_id",
        "IF(id % 2 = 0, 'apple', 'melon') AS text",
        "IF(id % 4 < 2, 'shop', NULL) AS site",
        "int(id % 4 IN (0, 3)) AS quality",
    )
    fitted_model = fit_quality_model(df, df, metadata=["site"], max_examples=200)
    scored_df = fitted_model.score(df, keep=["quality"])
    assert scored_df.filter("abs(score - quality) > 0.2").isEmpty()


def test_classifies_held_out_documents_accurately(spark, sample_dir):
    labels_df = queries.read_corpus(spark, sample_dir, "labels")
    held_out_df = (
        queries.quality_scores(spark, sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rates = dict(held_out_df.groupBy("quality").avg("predicted").collect())
    assert positive_rates[1] > 0.97 and positive_rates[0] < 0.1


def test_held_out_labels_and_extra_columns_do_not_affect_training(
    spark, sample_dir, model, tmp_path
):
    flipped_label_expr = (
        "IF(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality) AS quality"
    )
    labels_df = queries.read_corpus(spark, sample_dir, "labels")
    labels_df.selectExpr("doc_id", flipped_label_expr).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    documents_df = (
        queries.read_corpus(spark, sample_dir).select("doc_id", "text").repartition(3)
    )
    documents_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert (
        queries.quality_model(spark, str(tmp_path)).parameters == model.parameters
    ).all()


def test_edge_case_document_scores_depend_only_on_text(spark, model):
    scored_df = model.score(
        create_documents_df(spark, EDGE_CASE_DOCUMENTS), keep=["doc_id", "text"]
    )
    rows = scored_df.collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(EDGE_CASE_DOCUMENTS)
    assert all(0 <= row.score <= 1 for row in rows)
    assert len({row.score for row in rows if not row.text}) == 1
    assert find_plan_nodes(scored_df, "Exchange") == []


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    loaded_model = QualityModel.load(spark, str(tmp_path / "model"))
    df = create_documents_df(spark, [(1, generate_text(30, seed=1))])
    assert loaded_model.score(df).collect() == model.score(df).collect()


def test_end_of_long_text_affects_score(spark, model):
    clean_text = generate_text(3000, seed=1)
    # Append synthetic all-caps junk text.
    noisy_text = clean_text + generate_text(30_000, seed=2).upper().replace(" ", "!! ")
    scores = dict(
        model.score(
            create_documents_df(spark, enumerate([clean_text, noisy_text]))
        ).collect()
    )
    assert scores[0] > queries.MIN_QUALITY > scores[1]


def test_ignores_invalid_and_unmatched_labels(spark):
    df = create_documents_df(spark, [(1, "some text"), (None, None)])
    fitted_model = fit_quality_model(
        df, labels(spark, [(1, None), (1, 7), (None, 1), (2, 0)])
    )
    assert [row.score for row in fitted_model.score(df).collect()] == [0.5, 0.5]


def test_merges_duplicate_rows_and_conflicting_labels_into_one_example(spark):
    df = create_documents_df(spark, [(1, None), (1, None), (2, "fine words here")])
    fitted_model = fit_quality_model(
        df, labels(spark, [(1, 0), (1, 1), (2, 1), (2, 1)])
    )
    assert dict(fitted_model.score(df).collect()) == pytest.approx(
        {1: 0.5, 2: 1}, abs=0.05
    )
