"""k-means for bounded, low-dimensional data, with all restarts sharing a single scan.

Restarts guard against poor local optima, but each would normally need several scans. Instead,
Spark first aggregates the points into the non-empty cells of a fixed grid. The restarts run on that
summary, and the best result is refined with Lloyd's algorithm on all points until it converges.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row

from tickerloom.functions.sql import aliased_columns

_MAX_GRID_CELLS = 500_000
_MAX_STEPS = 1000


def with_clusters(
    df: DataFrame,
    features: Sequence[str],
    k: int,
    *,
    cells_per_axis: int = 48,
    restarts: int = 20,
    tolerance: float = 0.005,
    seed: int = 0,
) -> DataFrame:
    """Add a zero-based ``cluster_id`` to points whose features are in the range [-1, 1].

    Produces ``k`` non-empty clusters unless there are fewer distinct points. ``tolerance`` is the
    maximum fraction of points that may be closer to another cluster's centroid than to their own.
    ``df`` is scanned several times, so materialize it first.
    """
    if (cells_per_axis + 2) ** len(features) > _MAX_GRID_CELLS:
        raise ValueError("The grid is too fine for this many features.")
    mean_expr = f"array({', '.join(f'avg({name})' for name in features)})"
    bucket_exprs = {
        f"_{name}": f"width_bucket({name}, -1D, 1D, {cells_per_axis})"
        for name in features
    }
    cells = (
        df.groupBy(*aliased_columns(**bucket_exprs))
        .agg(*aliased_columns(size="count(*)", mean=mean_expr))
        .collect()
    )
    if not cells:
        return df.selectExpr("*", "0 AS cluster_id")

    cells.sort()
    centroids = _init_centroids(
        np.array([cell.mean for cell in cells]),
        np.array([cell.size for cell in cells], dtype=float),
        min(k, len(cells)),
        restarts,
        np.random.default_rng(seed),
    ).tolist()

    point_expr = f"array({', '.join(features)})"
    assignment, has_all_clusters = "-1", False
    for _ in range(_MAX_STEPS):
        new_assignment = _nearest_centroid(features, centroids)
        clusters = (
            df.selectExpr("*", f"{new_assignment} AS _new", f"{assignment} AS _old")
            .groupBy("_new")
            .agg(
                *aliased_columns(
                    size="count(*)",
                    moved="count_if(_new <> _old)",
                    mean=mean_expr,
                    lowest=f"min({point_expr})",
                    highest=f"max({point_expr})",
                )
            )
            .collect()
        )
        num_reassigned = sum(c.moved for c in clusters)
        num_points = sum(c.size for c in clusters)
        if has_all_clusters and num_reassigned <= tolerance * num_points:
            return df.selectExpr("*", f"{assignment} AS cluster_id")
        assignment = new_assignment
        had_empty_cluster = len(clusters) < len(centroids)
        centroids = _update_centroids(sorted(clusters), k)
        has_all_clusters = not had_empty_cluster and len(centroids) == len(clusters)
    raise RuntimeError(f"The clusters are not stable after {_MAX_STEPS} steps.")


def _nearest_centroid(
    features: Sequence[str], centroids: Sequence[Sequence[float]]
) -> str:
    def squared_distance_sql(centroid: Sequence[float]) -> str:
        diffs = [f"({name} - ({value!r}D))" for name, value in zip(features, centroid)]
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    candidates = (
        f"struct({squared_distance_sql(c)} AS distance, {i} AS id)"
        for i, c in enumerate(centroids)
    )
    return f"array_min(array({', '.join(candidates)})).id"


def _update_centroids(clusters: Sequence[Row], k: int) -> list[list[float]]:
    """Return cluster means. While fewer than ``k``, split clusters at distinct min/max points."""
    centroids, num_missing = [], k - len(clusters)
    for cluster in clusters:
        if num_missing and cluster.lowest != cluster.highest:
            centroids += [cluster.lowest, cluster.highest]
            num_missing -= 1
        else:
            centroids.append(cluster.mean)
    return centroids


def _init_centroids(
    cells: np.ndarray,
    weights: np.ndarray,
    k: int,
    restarts: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Return the centroids from the best of several weighted k-means++ runs on the grid cells."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((cells[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centroids = np.empty((0, cells.shape[1]))
        sampling_weights = weights
        for _ in range(k):
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(cells, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centroids).min(axis=1)
        for _ in range(_MAX_STEPS):
            member_weights = (
                np.eye(k)[squared_distances(centroids).argmin(axis=1)]
                * weights[:, None]
            )
            totals = member_weights.sum(axis=0)[:, None]
            new_centroids = np.where(
                totals > 0, member_weights.T @ cells / np.maximum(totals, 1), centroids
            )
            if np.allclose(new_centroids, centroids):
                return centroids
            centroids = new_centroids
        raise RuntimeError(
            f"The clusters of the grid are not stable after {_MAX_STEPS} steps."
        )

    return min(
        (run_kmeans() for _ in range(restarts)),
        key=lambda c: weights @ squared_distances(c).min(axis=1),
    )
