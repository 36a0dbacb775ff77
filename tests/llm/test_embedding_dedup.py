"""Test the epsilon grid order join against a brute-force pairwise comparison."""

from math import inf, nan

import numpy as np
import pyarrow as pa

from tests.llm.corpus import to_multiset, reference_component_ids, table
from tickerloom.llm import interval_join
from tickerloom.llm.embedding_dedup import find_candidate_block_pairs, link_embeddings
from tickerloom.llm.interval_join import Interval, LinkAccumulator


def create_embeddings_df(spark, rows):
    return table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def brute_force_adjacency(matrix, threshold):
    return (normalize_rows(matrix) @ normalize_rows(matrix).T >= threshold) & ~np.eye(
        len(matrix), dtype=bool
    )


def test_links_and_components_match_brute_force(spark):
    rng = np.random.default_rng(0)
    base = rng.normal(size=(40, 16)).repeat(10, axis=0) + rng.normal(0, 0.25, (400, 16))
    dense_cluster = base[0] + rng.normal(0, 0.01, (200, 16))
    duplicates = np.tile(base[50], (100, 1))
    matrix = np.vstack([base, dense_cluster, duplicates, 3 * base[60:70], -base[70:80]])
    ids = rng.permutation(len(matrix)).tolist()

    actual_df = link_embeddings(
        create_embeddings_df(spark, zip(ids, matrix.tolist())), block_size=24
    )

    adjacency = brute_force_adjacency(matrix, 0.95)
    expected = zip(
        ids,
        adjacency.sum(axis=1).tolist(),
        reference_component_ids(ids, np.argwhere(adjacency)),
    )
    assert to_multiset(actual_df) == to_multiset(
        (id, count, root, id == root) for id, count, root in expected
    )


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [inf, 1.0]] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1.0, 0.0, 0.0]),
    ]
    rows += [(None, [1e300, 0.3e300]), (22, [1e-300, 0.6e-300]), (None, None)]
    assert to_multiset(
        link_embeddings(create_embeddings_df(spark, rows))
    ) == to_multiset(
        [
            *((id, 0, id, True) for id in [*range(len(invalid_vectors)), 21]),
            *[(20, 2, 20, True)] * 2,
            (None, 3, 20, False),
            (22, 1, 20, False),
            (None, 0, None, False),
        ]
    )


def test_pairs_only_adjacent_blocks_for_collinear_points(spark):
    points_df = spark.range(600).selectExpr(
        "id div 2 AS block", "array(4D, id * 0.6D) AS point"
    )
    expected = [(block, block + step) for step in (0, 1) for block in range(300 - step)]
    assert to_multiset(find_candidate_block_pairs(points_df, 300)) == to_multiset(
        expected
    )


def test_skips_comparisons_for_distant_and_dense_intervals(monkeypatch):
    monkeypatch.setattr(interval_join, "_LEAF_VECTORS", 8)
    angles = np.sort(np.random.default_rng(0).uniform(0, 6, 1000).clip(2))
    vectors = np.stack([np.cos(angles), np.sin(angles)], axis=1)
    interval = Interval(vectors, vectors / np.sqrt(0.1), np.arange(1000))
    accumulator = LinkAccumulator(np.ones(1000, int), 0.95)

    accumulator.join(interval, interval)

    assert (
        accumulator.links.tolist()
        == brute_force_adjacency(vectors, 0.95).sum(axis=1).tolist()
    )
    assert not accumulator.roots.any()
    assert accumulator.comparisons < 0.05 * 1000**2 / 2
