"""Find vector pairs with high cosine similarity using locality-sensitive hashing (LSH).

Each random hyperplane contributes one signature bit, and the probability that two vectors differ in
a bit grows with their angle (Charikar, "Similarity estimation techniques from rounding algorithms",
2002). Each band of a few bits hashes the vectors into buckets. Only a key and a sketch are shuffled
to a bucket: the direction quantized to one byte per dimension, plus its quantization error. Two
sketches give a tight upper bound on cosine similarity, so filtering on them leaves few false
positives. Full vectors are fetched only for the remaining candidate pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickerloom.functions.sql import aliased_columns
from tickerloom.session import ScratchSpace, materialize

_MIN_BITS = 3
# At about this size, comparing a sketch with the rest of its bucket costs as much as shuffling it.
_BUCKET_SIZE = 4096
# Index of the first hyperplane used by the bands. Changing it changes which pairs a seed misses.
_FIRST_PLANE = 512
_SIGNED_AT_ONCE = 512
_SIEVED_AT_ONCE = 128
_MEASURED_AT_ONCE = 512
_MIN_BLOCKS = 4
_VECTORS_PER_BLOCK = 2**14
_PAIRS_PER_CELL = 2**21


def find_similar_pairs(
    vectors: DataFrame,
    dimensions: int,
    threshold: float,
    *,
    miss_rate: float = 0.03,
    tile_size: int = 4 * _BUCKET_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Return pairs ``key_a < key_b`` whose exact cosine ``similarity`` is at least ``threshold``.

    ``vectors`` must have a unique string ``key`` and a non-zero ``vector``. The false negative rate
    is about ``miss_rate`` for pairs at the threshold, and lower for more similar pairs.
    """
    if not 0 < threshold < 1:
        raise ValueError("The threshold must lie strictly between 0 and 1.")
    vectors = materialize(vectors.selectExpr("key", "vector"), "vectors")
    pairs_df = candidate_pairs(
        vectors, dimensions, threshold, miss_rate, tile_size, seed
    )
    return _with_cosine_similarity(pairs_df, vectors, dimensions).filter(
        f"similarity >= {threshold!r}D"
    )


def candidate_pairs(
    vectors: DataFrame,
    dimensions: int,
    threshold: float,
    miss_rate: float,
    tile_size: int,
    seed: int,
) -> DataFrame:
    """Return distinct pairs that share a bucket and whose similarity bound meets the threshold.

    Buckets much larger than ``tile_size`` are split into tiles that are compared pairwise, so a
    skewed bucket is spread over more tasks without losing any pairs.
    """
    bits, bands = choose_lsh_params(vectors.count(), threshold, miss_rate, _BUCKET_SIZE)
    signatures_df = vectors.mapInArrow(
        _make_signature_udf(dimensions, bits, bands, seed),
        "key string, sketch binary, error double, buckets array<bigint>",
    )
    with ScratchSpace(vectors.sparkSession) as scratch:
        bucketed_df = scratch.materialize(signatures_df, "sketches").selectExpr(
            "key", "sketch", "error", "posexplode_outer(buckets) AS (band, bucket)"
        )
        # Materialize so Spark knows the size and can broadcast it instead of shuffling bucketed_df.
        skewed_buckets_df = scratch.materialize(
            bucketed_df.groupBy("band", "bucket")
            .agg(*aliased_columns(tiles=f"int(ceil(count(*) / {tile_size}))"))
            .filter("tiles > 2"),
            "crowded-buckets",
        )
        pairs_df = (
            bucketed_df.join(skewed_buckets_df, ["band", "bucket"], "left")
            .selectExpr(
                "* EXCEPT (tiles)",
                "int(pmod(xxhash64(key), coalesce(tiles, 1))) AS tile",
                "explode(sequence(0, coalesce(tiles, 1) - 1)) AS partner",
            )
            .selectExpr(
                "*", "least(tile, partner) AS low", "greatest(tile, partner) AS high"
            )
            .drop("partner")
            .groupBy("band", "bucket", "low", "high")
            .applyInArrow(
                _make_candidate_filter(dimensions, threshold),
                "one string, other string",
            )
            .selectExpr("least(one, other) AS key_a", "greatest(one, other) AS key_b")
        )
        return materialize(pairs_df.distinct(), "candidate-pairs")


def choose_lsh_params(
    num_vectors: int, threshold: float, miss_rate: float, bucket_size: int
) -> tuple[int, int]:
    """Return the bits per band and number of bands for the target bucket size and miss rate."""
    bits = max(_MIN_BITS, math.ceil(math.log2(max(num_vectors, 1) / bucket_size)))
    collision_prob = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))


def _with_cosine_similarity(
    pairs_df: DataFrame, vectors: DataFrame, dimensions: int
) -> DataFrame:
    """Add each pair's exact ``similarity``, without shuffling a vector for every pair.

    Keys are hashed into blocks, and the pairs between two blocks form a cell. Each vector is
    shuffled once per cell that needs it, regardless of how many pairs in that cell use it.
    """
    num_blocks = max(
        _MIN_BLOCKS,
        math.ceil(vectors.count() / _VECTORS_PER_BLOCK),
        math.ceil(math.sqrt(2 * pairs_df.count() / _PAIRS_PER_CELL)),
    )
    block_ids = ", ".join(f"pmod(xxhash64(key_{side}), {num_blocks})" for side in "ab")
    cell_expr = f"least({block_ids}) * {num_blocks} + greatest({block_ids}) AS cell"
    cell_keys_df = pairs_df.selectExpr(
        cell_expr, "explode(array(key_a, key_b)) AS key"
    ).distinct()

    def compute_similarity(cell_pairs: pa.Table, cell_vectors: pa.Table) -> pa.Table:
        matrix = (
            cell_vectors["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, dimensions)
        )
        idx_a, idx_b = (
            pc.index_in(cell_pairs[f"key_{side}"], cell_vectors["key"]).to_numpy()
            for side in "ab"
        )
        squared_norms = np.vecdot(matrix, matrix)
        dot_products = np.empty(len(cell_pairs))
        for start in range(0, len(cell_pairs), _MEASURED_AT_ONCE):
            chunk = slice(start, start + _MEASURED_AT_ONCE)
            dot_products[chunk] = np.vecdot(matrix[idx_a[chunk]], matrix[idx_b[chunk]])
        cosines = dot_products / np.sqrt(squared_norms[idx_a] * squared_norms[idx_b])
        return cell_pairs.drop_columns("cell").append_column(
            "similarity", pa.array(cosines.clip(max=1))
        )

    return (
        pairs_df.selectExpr("key_a", "key_b", cell_expr)
        .groupBy("cell")
        .cogroup(cell_keys_df.join(vectors, "key").groupBy("cell"))
        .applyInArrow(
            compute_similarity, "key_a string, key_b string, similarity double"
        )
    )


def _make_signature_udf(dimensions: int, bits: int, bands: int, seed: int) -> Callable:
    def normalize(matrix: np.ndarray) -> np.ndarray:
        return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        shape = (dimensions, _FIRST_PLANE + bands * bits)
        hyperplanes = np.random.default_rng(seed).standard_normal(shape)[
            :, _FIRST_PLANE:
        ]
        for batch in batches:
            for offset in range(0, batch.num_rows, _SIGNED_AT_ONCE):
                chunk = batch.slice(offset, _SIGNED_AT_ONCE)
                vectors = chunk["vector"].flatten().to_numpy().reshape(-1, dimensions)
                quantized = np.rint(
                    vectors / np.abs(vectors).max(axis=1, keepdims=True) * 127
                )
                bucket_ids = (vectors @ hyperplanes > 0).reshape(-1, bits) @ (
                    1 << np.arange(bits)
                )
                buckets = pa.ListArray.from_arrays(
                    np.arange(0, len(bucket_ids) + 1, bands), bucket_ids
                )
                yield pa.record_batch(
                    {
                        "key": chunk["key"],
                        "sketch": [row.tobytes() for row in quantized.astype(np.int8)],
                        "error": np.linalg.norm(
                            normalize(vectors) - normalize(quantized), axis=1
                        ).astype(float),
                        "buckets": buckets,
                    }
                )

    return compute_signatures


def _make_candidate_filter(dimensions: int, threshold: float) -> Callable:
    # Sketches are multiplied in float32, so lower the threshold enough to cover rounding error.
    cutoff = threshold - 4 * dimensions * float(np.finfo(np.float32).eps)

    def filter_candidates(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        low_tile, high_tile = (part.as_py() for part in group_key[2:])
        table = pa.Table.from_batches(batches).sort_by("tile")
        keys = table["key"].combine_chunks()
        errors = np.float32(table["error"].to_numpy())
        sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.int8)
        unit_vectors = sketches.reshape(-1, dimensions).astype(np.float32)
        unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)

        low_tile_size = np.count_nonzero(table["tile"].to_numpy() == low_tile)
        for row_start in range(0, low_tile_size, _SIEVED_AT_ONCE):
            chunk = slice(row_start, min(row_start + _SIEVED_AT_ONCE, low_tile_size))
            column_start = row_start if low_tile == high_tile else low_tile_size
            bounds = unit_vectors[chunk] @ unit_vectors[column_start:].T
            bounds += errors[column_start:]
            matches = np.flatnonzero(bounds >= cutoff - errors[chunk, None])
            row, column = np.unravel_index(matches, bounds.shape)
            idx_a = row + row_start
            idx_b = column + column_start
            yield pa.record_batch(
                {
                    "one": keys.take(idx_a[idx_a < idx_b]),
                    "other": keys.take(idx_b[idx_a < idx_b]),
                }
            )

    return filter_candidates
