"""Tests that similarity search finds planted pairs at a fraction of the all-pairs cost."""

import numpy as np
import pyarrow as pa
import pytest

from tests.event_log import collect_task_metrics
from tickerloom.operators import similarity

COUNT, DIMENSIONS, PLANTED = 10_000, 366, 1000
NEAR_DUPLICATE_COUNT = 400


def search_planted_pairs(spark):
    rng = np.random.default_rng(0)
    matrix = rng.standard_normal((COUNT, DIMENSIONS))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    # Each planted pair has a cosine similarity of exactly 0.61, just above the threshold.
    for left, right in matrix[: 2 * PLANTED].reshape(PLANTED, 2, -1):
        right -= (right @ left) * left
        right[:] = 0.61 * left + np.sqrt(1 - 0.61**2) * right / np.linalg.norm(right)
    vectors = pa.table(
        {"key": [f"{n:05d}" for n in range(COUNT)], "vector": list(matrix)}
    )
    candidate_counts = []
    original_candidate_pairs = similarity.candidate_pairs

    def spy_candidate_pairs(*args):
        candidates_df = original_candidate_pairs(*args)
        candidate_counts.append(candidates_df.count())
        return candidates_df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(similarity, "candidate_pairs", spy_candidate_pairs)
        pairs = similarity.find_similar_pairs(
            spark.createDataFrame(vectors), DIMENSIONS, 0.6
        ).collect()

    print(f"{len(pairs)} pairs found with {candidate_counts[0]} exact comparisons")
    assert {(int(a), int(b)) for a, b, _ in pairs} <= {
        (2 * n, 2 * n + 1) for n in range(PLANTED)
    }
    assert len(pairs) >= 0.95 * PLANTED
    assert candidate_counts[0] < 2 * PLANTED


def test_candidates_are_pruned_and_vectors_are_not_shuffled_per_band(tmp_path):
    jobs = {"search": search_planted_pairs}
    settings = {"spark.sql.shuffle.partitions": "8"}
    tasks = [
        task
        for stage in collect_task_metrics(jobs, settings, tmp_path)["search"]
        for task in stage
    ]
    shuffle_bytes = sum(
        task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks
    )
    print(f"{shuffle_bytes} bytes shuffled")
    assert shuffle_bytes < 4 * COUNT * DIMENSIONS * 8


def test_common_factor_does_not_produce_false_candidates(spark):
    rng = np.random.default_rng(0)
    # Pairwise cosine similarity is about 0.4; only the 20 duplicated vectors exceed the threshold.
    matrix = rng.standard_normal((600, DIMENSIONS)) + 0.8 * rng.choice(
        [-1, 1], DIMENSIONS
    )
    matrix = np.vstack([matrix, matrix[:20]])
    keys = [f"{n:03d}" for n in range(len(matrix))]
    vectors_df = spark.createDataFrame(pa.table({"key": keys, "vector": list(matrix)}))

    candidates = similarity.candidate_pairs(
        vectors_df, DIMENSIONS, 0.6, 0.03, 2048, 0
    ).collect()

    assert sorted(map(tuple, candidates)) == list(zip(keys[:20], keys[600:]))


def search_near_copies(spark):
    matrix = 1 + 0.1 * np.random.default_rng(0).standard_normal(
        (NEAR_DUPLICATE_COUNT, DIMENSIONS)
    )
    vectors = pa.table(
        {"key": list(map(str, range(NEAR_DUPLICATE_COUNT))), "vector": list(matrix)}
    )
    pairs_df = similarity.find_similar_pairs(
        spark.createDataFrame(vectors), DIMENSIONS, 0.6
    )
    assert pairs_df.count() == NEAR_DUPLICATE_COUNT * (NEAR_DUPLICATE_COUNT - 1) // 2


def test_vectors_are_not_shuffled_per_pair(tmp_path):
    jobs = {"search": search_near_copies}
    settings = {"spark.sql.shuffle.partitions": "8"}
    tasks = [
        task
        for stage in collect_task_metrics(jobs, settings, tmp_path)["search"]
        for task in stage
    ]
    shuffle_bytes = sum(
        task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks
    )
    assert shuffle_bytes < 30 * NEAR_DUPLICATE_COUNT * DIMENSIONS * 8
