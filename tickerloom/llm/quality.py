"""Score document quality with a factorisation machine (Rendle, 2010).

Each feature has a linear weight and a short vector of latent factors. Pairwise interactions are dot
products of these vectors, so the model can learn that a high digit ratio is fine in one kind of
text but not in another. The sum over all pairs takes linear time, because it equals half the
difference between the squared sum and the sum of squares.

Training uses iterative parameter mixing (McDonald, Hall and Mann, 2010): shards of the labelled
rows are fitted in parallel, and their parameters are averaged after each round.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, xxhash64

from tickerloom.functions.sql import aliased_columns, quoted
from tickerloom.llm.columns import text_or_empty
from tickerloom.llm.quality_features import (
    NUM_DENSE_FEATURES,
    SparseFeatures,
    extract_features,
)
from tickerloom.llm.tasks import map_column
from tickerloom.session import ScratchSpace

# Limit memory use: example ids are broadcast, and each shard's model is collected to the driver.
_MAX_EXAMPLES = 2**20
_MAX_PARAMETERS_IN_ALL_COPIES = 2**26

_EXAMPLES_PER_SHARD = 2048
_SPELLS = 3
_STEPS_PER_SPELL = 64
_EXAMPLES_PER_STEP = 32
_LEARNING_RATE = 0.1
_DECAY = 0.01
_INITIAL_SPREAD = 0.01


@dataclass(frozen=True, eq=False)
class QualityModel:
    """Factorisation machine with one ``parameters`` row per feature: its weight, then factors."""

    parameters: np.ndarray
    metadata: tuple[str, ...] = ()

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        """Load a model written by :meth:`save`."""
        row = spark.read.parquet(path).first()
        parameters = np.frombuffer(row.parameters, "<f4").reshape(row.dimensions, -1)
        return cls(parameters, tuple(row.metadata))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory as a single-row Parquet table."""
        row = (
            self.parameters.astype("<f4").tobytes(),
            len(self.parameters),
            list(self.metadata),
        )
        schema = "parameters binary, dimensions int, metadata array<string>"
        spark.createDataFrame([row], schema).coalesce(1).write.parquet(path)

    def score(
        self,
        documents: DataFrame,
        *,
        text: str = "text",
        keep: Sequence[str] = ("doc_id",),
    ) -> DataFrame:
        """Return the ``keep`` columns and ``score``, the probability of label 1, without a shuffle.

        The score depends only on the full text and the model's metadata. Null and empty texts are
        scored as having no words, and null metadata is treated as its own category. Duplicate rows
        and null ids are preserved, and a ``keep`` column named ``score`` is replaced.
        """
        broadcast_params = documents.sparkSession.sparkContext.broadcast(
            self.parameters
        )

        def score_batch(inputs: pa.Array) -> list:
            return [
                predict(
                    broadcast_params.value,
                    extract_features(inputs, len(broadcast_params.value)),
                )
            ]

        inputs = _input_struct(text, self.metadata)
        return map_column(documents, inputs, score_batch, {"score": "double"}, keep)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    metadata: Sequence[str] = (),
    max_examples: int = 16_384,
    dimensions: int = 2**16,
    rank: int = 8,
    text: str = "text",
    id_column: str = "doc_id",
    label: str = "quality",
) -> QualityModel:
    """Fit a model to ``label`` (0 to 1) on up to ``max_examples`` documents sampled by id hash.

    ``metadata`` lists SQL expressions to use as additional categorical features. Labels that are
    null, out of range or have no matching document are ignored. Examples are deduplicated by id:
    labels are averaged and the first text in sort order is used. With no training examples, every
    score is 0.5.
    """
    if dimensions <= NUM_DENSE_FEATURES:
        raise ValueError(f"A model needs more than {NUM_DENSE_FEATURES} dimensions.")
    total_parameters = -(-max_examples // _EXAMPLES_PER_SHARD) * dimensions * (1 + rank)
    if max_examples > _MAX_EXAMPLES or total_parameters > _MAX_PARAMETERS_IN_ALL_COPIES:
        raise ValueError("Choose fewer examples, fewer dimensions or a lower rank.")
    inputs_df = documents.select(
        *aliased_columns(id=quoted(id_column), inputs=_input_struct(text, metadata))
    )
    sampled_labels_df = (
        labels.select(
            *aliased_columns(id=quoted(id_column), target=f"double({quoted(label)})")
        )
        .filter("target BETWEEN 0 AND 1")
        .groupBy("id")
        .agg(*aliased_columns(target="avg(target)"))
        .join(inputs_df.select("id").distinct(), "id", "left_semi")
        .orderBy(xxhash64("id"), "id")
        .limit(max_examples)
    )
    parameters = np.zeros((dimensions, 1 + rank), np.float32)
    with ScratchSpace(documents.sparkSession) as scratch:
        train_df = scratch.materialize(
            _build_training_examples(inputs_df, sampled_labels_df, dimensions),
            "quality-examples",
        )
        num_shards = -(-train_df.count() // _EXAMPLES_PER_SHARD)
        if num_shards:
            rng = np.random.default_rng(0)
            parameters[:, 1:] = rng.normal(0, _INITIAL_SPREAD, (dimensions, rank))
            for round_index in range(_SPELLS):
                parameters = _train_shards(
                    train_df, num_shards, parameters, round_index
                )
    return QualityModel(parameters, tuple(metadata))


def predict(parameters: np.ndarray, features: SparseFeatures) -> np.ndarray:
    """Return the probability of label 1 for each document."""
    return _forward(parameters, features)[0]


def _input_struct(text: str, metadata: Sequence[str]) -> str:
    hash_exprs = (f"xxhash64({i}, string({expr}))" for i, expr in enumerate(metadata))
    array_expr = f"CAST(array({', '.join(hash_exprs)}) AS array<bigint>)"
    return f"struct({text_or_empty(text)} AS text, {array_expr} AS metadata)"


def _build_training_examples(
    inputs: DataFrame, sampled_labels_df: DataFrame, dimensions: int
) -> DataFrame:
    """Return each sampled id's target and features. The sample is bounded, so it is broadcast."""
    by_example = inputs.join(broadcast(sampled_labels_df), "id").groupBy("id", "target")
    return map_column(
        by_example.agg(*aliased_columns(inputs="min(inputs)")),
        "inputs",
        lambda documents: extract_features(documents, dimensions).to_lists(),
        {"indices": "array<int>", "weights": "array<float>"},
        ["id", "target"],
    )


def _train_shards(
    train_df: DataFrame, num_shards: int, parameters: np.ndarray, round_index: int
) -> np.ndarray:
    """Train a copy of the model on each shard and return the averaged parameters."""
    broadcast_params = train_df.sparkSession.sparkContext.broadcast(parameters)

    def train_shard(shard: pa.Table) -> pa.Table:
        examples = shard.sort_by("id").combine_chunks().to_batches()[0]
        return pa.table(
            {
                "model": [
                    _run_adagrad(
                        broadcast_params.value.copy(), examples, round_index
                    ).tobytes()
                ]
            }
        )

    sharded_df = train_df.selectExpr("*", f"pmod(hash(id), {num_shards}) AS shard")
    by_shard = sharded_df.repartition(num_shards, "shard").groupBy("shard")
    models = by_shard.applyInArrow(train_shard, "model binary").collect()
    broadcast_params.destroy()
    total = sum(
        np.frombuffer(row.model, np.float32).astype(np.float64) for row in models
    )
    return (total / len(models)).astype(np.float32).reshape(parameters.shape)


def _forward(
    parameters: np.ndarray, features: SparseFeatures
) -> tuple[np.ndarray, ...]:
    """Return probabilities, feature terms (parameters times value) and their per-document sums."""
    starts = features.bounds[:-1]
    terms = parameters.take(features.indices, axis=0) * features.values[:, None]
    sums = np.add.reduceat(terms, starts)
    sum_of_squares = np.add.reduceat(
        np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:]), starts
    )
    logits = sums[:, 0] + (np.square(sums[:, 1:]).sum(axis=1) - sum_of_squares) / 2
    return np.exp(-np.logaddexp(0, -logits.astype(np.float64))), terms, sums


def _run_adagrad(
    parameters: np.ndarray, examples: pa.RecordBatch, seed: int
) -> np.ndarray:
    """Minimise the logistic loss with AdaGrad on random mini-batches."""
    rng = np.random.default_rng(seed)
    squared_grad_sum = np.ones_like(parameters)
    for _ in range(_STEPS_PER_SPELL):
        batch = examples.take(rng.integers(examples.num_rows, size=_EXAMPLES_PER_STEP))
        features = SparseFeatures.from_lists(batch["indices"], batch["weights"])
        probabilities, terms, sums = _forward(parameters, features)
        row_indices = np.repeat(np.arange(batch.num_rows), np.diff(features.bounds))
        entry_grads = sums[row_indices] - terms
        entry_grads[:, 0] = 1
        entry_grads *= (
            (probabilities - batch["target"].to_numpy())[row_indices] * features.values
        )[:, None]

        active_indices, inverse_indices = np.unique(
            features.indices, return_inverse=True
        )
        gradient = np.stack(
            [np.bincount(inverse_indices, grad) for grad in entry_grads.T], axis=1
        )
        gradient += _DECAY * parameters[active_indices]
        squared_grad_sum[active_indices] += np.square(gradient)
        parameters[active_indices] -= (
            _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum[active_indices])
        )
    return parameters
