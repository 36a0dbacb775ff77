"""Compute the leading singular vector of a tall-and-skinny matrix."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickerloom.functions.sql import aliased_columns


def with_leading_factor(df: DataFrame, dimensions: int) -> DataFrame:
    """Add ``loading`` and ``explained_share``, treating each ``vector`` as a row of a matrix.

    The loadings are the leading left singular vector, with unit norm and a non-negative sum.
    One pass computes the Gram matrix, whose size depends only on ``dimensions``, and a second
    projects each row onto its leading eigenvector. ``df`` is read twice, so materialize it first.
    """
    moments = _compute_gram_matrix(df, dimensions)
    gram = moments[:-1, :-1]
    column_sums = moments[:-1, -1]
    eigenvalues, eigenvectors = np.linalg.eigh(gram, UPLO="U")
    top_eigenvalue = float(eigenvalues[-1])
    top_eigenvector = eigenvectors[:, -1]
    if top_eigenvalue <= 0:
        return df.selectExpr(
            "*", "double(NULL) AS loading", "double(NULL) AS explained_share"
        )

    scale = math.copysign(1 / math.sqrt(top_eigenvalue), column_sums @ top_eigenvector)
    weights = ", ".join(f"{weight!r}D" for weight in (top_eigenvector * scale).tolist())
    products = f"zip_with(vector, array({weights}), (value, weight) -> value * weight)"
    return df.selectExpr(
        "*",
        f"aggregate({products}, 0D, (total, product) -> total + product) AS loading",
        f"{top_eigenvalue / float(np.trace(gram))!r}D AS explained_share",
    )


def _compute_gram_matrix(df: DataFrame, dimensions: int) -> np.ndarray:
    """Return the Gram matrix's upper triangle, appending a column of ones to get column sums."""
    size = dimensions + 1

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((size, size))
        for batch in batches:
            matrix = np.ones((batch.num_rows, size))
            matrix[:, :-1] = (
                batch["vector"].flatten().to_numpy().reshape(-1, dimensions)
            )
            gram += matrix.T @ matrix
        nonzero_indices = np.flatnonzero(np.triu(gram))
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": gram.ravel()[nonzero_indices]}
        )

    gram_entries = (
        df.selectExpr("vector")
        .mapInArrow(compute_partial_gram, "cell bigint, value double")
        .groupBy("cell")
        .agg(*aliased_columns(value="sum(value)"))
        .toArrow()
    )
    moments = np.zeros(size * size)
    moments[gram_entries["cell"].to_numpy()] = gram_entries["value"].to_numpy()
    return moments.reshape(size, size)
