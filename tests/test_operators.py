"""Tests for the generic operators against brute-force reference implementations."""

import itertools
import random
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import sorted_values, values
from tickerloom.operators import kmeans
from tickerloom.operators.asof import asof_join
from tickerloom.operators.keyed import (
    blockwise_join,
    build_day_bitmaps,
    first_per_key,
    join_aggregate,
    last_per_key,
    salted_join,
    select_new_rows,
)
from tickerloom.operators.kmeans import with_clusters
from tickerloom.operators.leading_factor import with_leading_factor
from tickerloom.operators.ordered import (
    BlockSpec,
    with_row_index,
    compute_value_ranks,
    with_previous,
)
from tickerloom.operators.similarity import choose_lsh_params, find_similar_pairs
from tickerloom.operators.smoothing import with_exponential_mean
from tickerloom.session import ScratchSpace


def table(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


def create_vectors_df(spark, matrix):
    return table(
        spark, key=[f"{n:04d}" for n in range(len(matrix))], vector=matrix.tolist()
    )


def test_first_and_last_per_key_return_entire_row(spark):
    df = table(spark, key=["a", "a", "a"], place=[2, 1, 3], value=[5, None, 7])
    assert values(first_per_key(df, ["key"], ["place"])) == [("a", 1, None)]
    assert values(last_per_key(df, ["key"], ["place"])) == [("a", 3, 7)]


def test_null_keys_never_conflict(spark):
    incoming_df = table(
        spark, key=["old", "new", "new", None, None], place=[1, 3, 2, 4, 5]
    )
    existing_df = table(spark, key=["old", None])
    new_df = select_new_rows(incoming_df, existing_df, ["key"], "place")
    assert sorted_values(new_df) == [("new", 2), (None, 4), (None, 5)]


@pytest.mark.parametrize("dense", [True, False])
def test_deduplication_with_day_bitmaps_is_exact(spark, dense):
    rng = random.Random(0)
    days = [
        None,
        date(9999, 12, 31),
        *(date(1970, 1, 1) + timedelta(n) for n in range(-70, 70)),
    ]
    keys = list(itertools.product(["a", "b", None], days))
    existing = rng.choices(keys, k=300)
    incoming = [*keys, *keys, ("c", days[1])]
    existing_df = table(
        spark, key=[key for key, _ in existing], day=[day for _, day in existing]
    )
    names, dates = zip(*incoming)
    incoming_df = table(spark, key=names, day=dates, place=range(len(incoming)))

    bitmaps_df = build_day_bitmaps(existing_df, ["key", "day"], "day", dense=dense)
    new_df = select_new_rows(
        incoming_df, bitmaps_df, ["key", "day"], "place", day="day"
    )

    assert sorted(position for (position,) in values(new_df, "place")) == [
        position
        for position, key in enumerate(incoming)
        if None in key or key not in [*existing, *incoming[:position]]
    ]


def test_blockwise_join_drops_only_duplicates(spark):
    df = table(spark, key=["a", "a", "a", "a", "b", "c"], id=[-1, 1, 1, 2**40, 2, 3])
    lookup_df = table(spark, key=["a", "b", "d"], value=[10, None, 30])
    assert sorted_values(blockwise_join(df, lookup_df, ["key"], "id")) == sorted_values(
        df.distinct().join(lookup_df, "key")
    )


@pytest.fixture
def scaled_down(spark):
    """Disable auto-broadcast and lower AQE thresholds so small tables behave like large ones."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.mark.usefixtures("scaled_down")
def test_join_aggregate_distributes_hot_key_across_tasks(spark):
    df = spark.range(200_000, numPartitions=8).selectExpr(
        "id", "IF(id % 10 = 0, id, -1) AS key"
    )
    counts_df = df.groupBy("key").count()

    def count_rows_per_task(joined_df):
        task_ids = joined_df.selectExpr("*", "spark_partition_id() AS task").toArrow()[
            "task"
        ]
        return np.bincount(task_ids.to_numpy())

    rows_per_task = count_rows_per_task(join_aggregate(df, counts_df, ["key"]))
    assert rows_per_task.sum() == 200_000
    assert rows_per_task.max() < 50_000
    assert count_rows_per_task(df.join(counts_df, "key")).max() >= 180_000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = table(spark, key=["hot"] * 3000 + ["cold", "absent", None], id=range(3003))
    lookup_df = table(spark, key=["hot", "hot", "cold", "unused", None], value=range(5))
    salted_df = salted_join(df, lookup_df, ["key"], "id", how)
    assert sorted_values(salted_df) == sorted_values(df.join(lookup_df, "key", how))


def test_row_index_is_ordered_and_contiguous(spark):
    df = spark.range(100, numPartitions=10).filter(
        "id % 3 = 0 AND id NOT BETWEEN 0 AND 29"
    )
    with ScratchSpace(spark) as scratch:
        actual = sorted_values(with_row_index(df, "number", scratch), "number", "id")
    assert actual == list(enumerate(range(30, 100, 3)))


@pytest.mark.parametrize("where", ["true", "key IS NULL"])
def test_with_previous_matches_lag_across_blocks(spark, where):
    rng = random.Random(0)
    df = table(
        spark,
        key=rng.choices(["a", "b", None], k=300),
        place=rng.sample(range(1000), 300),
        value=rng.choices([1, 2, 3, None], k=300),
    )
    expected_df = df.selectExpr(
        "*", "lag(value) OVER (PARTITION BY key ORDER BY place)"
    )

    block_spec = BlockSpec("place div 10", where)
    actual_df = with_previous(
        df, ["key"], ["place"], block_spec, "value", "previous", sort=True
    )

    assert values(actual_df) == sorted_values(expected_df)


def test_with_previous_distributes_large_group_across_tasks(spark):
    df = spark.range(600_000).selectExpr(
        "string(NULL) AS key", "id", "hash(id) AS value"
    )
    lag_df = with_previous(
        df, ["key"], ["id"], BlockSpec("id div 1000"), "value", "previous"
    )
    tasks_df = lag_df.selectExpr(
        "spark_partition_id() AS task", "previous = hash(id - 1) AS right"
    )
    row_counts = [
        count for _, count in tasks_df.filter("right").groupBy("task").count().collect()
    ]
    assert sum(row_counts) == 599_999
    assert max(row_counts) < 300_000


def test_value_ranks_count_ties_and_smaller_values(spark):
    rng = random.Random(0)
    choices = [
        None,
        0.0,
        1e-9,
        -1e-9,
        5.0,
        -5.0,
        1e17,
        *(1e6 + step for step in range(0, 900, 30)),
    ]
    rows = [(rng.choice(["a", None]), rng.choice(choices)) for _ in range(400)]
    keys, numbers = zip(*rows)

    ranks_df = compute_value_ranks(
        table(spark, key=keys, value=numbers), ["key"], "value"
    )

    non_null_rows = [row for row in rows if row[1] is not None]
    assert set(values(ranks_df, "key", "value", "ties", "below")) == {
        (
            key,
            x,
            non_null_rows.count((key, x)),
            sum(k == key and y < x for k, y in non_null_rows),
        )
        for key, x in non_null_rows
    }


def test_asof_join_matches_latest_row_even_if_value_is_null(spark):
    df = table(spark, key=["a", "a", "a", "a", "b", None], time=[1, 2, 3, 9, 5, 5])
    rates_df = table(spark, key=["a", "a", None], time=[2, 4, 1], rate=[10, None, 99])
    joined_df = asof_join(df, {"found": rates_df}, "key", "time")
    assert sorted_values(joined_df, "key", "time", "found.time", "found.rate") == [
        ("a", 1, None, None),
        ("a", 2, 2, 10),
        ("a", 3, 2, 10),
        ("a", 9, 4, None),
        ("b", 5, None, None),
    ]


@pytest.mark.parametrize(("decay", "steps"), [(0.94, 13_000), (0.01, 400)])
def test_exponential_mean_matches_recurrence_on_long_series(spark, decay, steps):
    rng = random.Random(0)
    # After the long run of zeros, the mean depends only on the carry-over from earlier blocks.
    series = [rng.random() if step < steps * 0.7 else 0.0 for step in range(steps)]
    df = table(spark, key=["a"] * steps, time=range(steps), value=series)

    means_df = with_exponential_mean(df, "key", "time", "value", "mean", decay)

    expected = list(
        itertools.accumulate(series, lambda mean, x: decay * mean + (1 - decay) * x)
    )
    actual = [mean for _, mean in sorted_values(means_df, "time", "mean")]
    assert actual == pytest.approx(expected, rel=1e-9, abs=0)


@pytest.mark.parametrize("tile_size", [2048, 16])
def test_similar_pairs_are_correct_and_unique_with_high_recall(spark, tile_size):
    rng = np.random.default_rng(0)
    matrix = rng.standard_normal((12, 40)).repeat(10, axis=0) + 0.8 * rng.normal(
        size=(120, 40)
    )
    # A third of the vectors are identical, which creates a hot bucket in every LSH band.
    matrix = np.vstack([matrix, np.tile(matrix[0], (60, 1))])
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    cosines = np.triu(normalized @ normalized.T, 1)
    expected = {
        (f"{a:04d}", f"{b:04d}"): cosines[a, b]
        for a, b in zip(*np.nonzero(cosines >= 0.6))
    }

    actual = values(
        find_similar_pairs(
            create_vectors_df(spark, matrix), 40, 0.6, tile_size=tile_size
        )
    )

    assert len({(a, b) for a, b, _ in actual}) == len(actual) >= 0.99 * len(expected)
    assert [cosine for *_, cosine in actual] == pytest.approx(
        [expected[a, b] for a, b, _ in actual]
    )


def test_lsh_candidate_fraction_decreases_with_vector_count():
    lsh_params = [
        choose_lsh_params(count, 0.6, 0.01, 2048) for count in (10**5, 10**7, 10**9)
    ]
    fractions = [bands / 2**bits for bits, bands in lsh_params]
    assert fractions[0] > 5 * fractions[1] > 25 * fractions[2]


@pytest.mark.parametrize("sign", [1, -1])
def test_leading_factor_matches_full_svd(spark, sign):
    rng = np.random.default_rng(0)
    factor = np.outer(rng.random(200), rng.normal(size=30))
    matrix = sign * factor + rng.normal(size=(200, 30))
    left_vectors, singular_values, _ = np.linalg.svd(matrix)
    expected = left_vectors[:, 0] * np.sign(left_vectors[:, 0].sum())

    result_df = with_leading_factor(create_vectors_df(spark, matrix).repartition(3), 30)

    _, loadings, shares = zip(
        *sorted_values(result_df, "key", "loading", "explained_share")
    )
    assert loadings == pytest.approx(expected, abs=1e-9)
    assert shares[0] == pytest.approx(singular_values[0] ** 2 / (matrix**2).sum())


@pytest.mark.parametrize(
    ("xs", "cluster_count"),
    [
        ([0.1] * 7, 1),
        ([0.1, 0.1, 0.1, -1.0, 1.0], 3),
        ([0.1 + step * 1e-7 for step in range(9)], 4),
        ([-1.0, 0.3, 0.3 + 1e-9, 0.3 + 2e-9], 4),
    ],
    ids=["one point", "too few points", "all in one grid cell", "two grid cells"],
)
def test_clusters_are_never_empty(spark, xs, cluster_count):
    clustered = values(with_clusters(table(spark, x=xs), ["x"], k=4))
    assert {cluster for _, cluster in clustered} == set(range(cluster_count))
    assert len(set(clustered)) == len(set(xs))


def test_kmeans_raises_if_not_converged(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "_MAX_STEPS", 1)
    with pytest.raises(RuntimeError, match="not stable"):
        with_clusters(table(spark, x=[-0.5, 0.5]), ["x"], k=2)
