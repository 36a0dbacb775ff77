"""Find near-duplicate embeddings with an exact epsilon grid order join (Böhm et al., 2001).

Unit vectors with a cosine similarity of at least t lie within epsilon = sqrt(2 - 2t) of each other.
They are sorted by their cell in an epsilon-wide grid over the leading principal components, then
split into blocks. A pair of intervals in this order is pruned if their bounding boxes are more than
epsilon apart. Other pairs are split and joined recursively: by Spark down to block pairs, and then
within each task.

The join is exact on any data. Pruning efficiency depends on how much variance the leading
components explain, and almost nothing is pruned for uniformly distributed vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickerloom.functions.sql import aliased_columns, quoted
from tickerloom.llm.components import with_component_ids
from tickerloom.llm.interval_join import MARGIN, Interval, LinkAccumulator
from tickerloom.llm.tasks import Batches, map_column, map_slices
from tickerloom.operators.keyed import salted_join
from tickerloom.operators.ordered import with_row_index
from tickerloom.session import ScratchSpace, materialize

_GRID_DIMENSIONS = 12
# PCA uses at most this many coordinates, which bounds the size of the covariance matrix. Any
# orthonormal axes give the same links, and cosine similarity always uses the full vectors.
_MAX_COVARIANCE_WIDTH = 2048
# Spark splits an interval of blocks into 2^4 parts at a time.
_SPLIT_BITS = 4
_BLOCK_BYTES = 2**22


def link_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.95,
    *,
    vector: str = "embedding",
    id_column: str = "vec_id",
    block_size: int | None = None,
) -> DataFrame:
    """Link all vectors whose double-precision cosine similarity is at least ``threshold``.

    Returns each row's id, ``n_links`` (the number of other rows linked directly), ``component_id``
    (the smallest id in its connected component) and ``kept`` (whether that is its own id).

    Vectors that are null, empty, all zero or contain a null or non-finite value have no links, and
    vectors of different dimensions never link. Duplicate rows are preserved and link to each other.
    A row with a null id contributes to link counts and connectivity, but is never marked ``kept``.
    Other columns are ignored. ``block_size`` defaults to the number of vectors that fit in 4 MiB
    and only affects how the work is partitioned.
    """
    if not -1 <= threshold < 1:
        raise ValueError("The threshold is a cosine below 1.")
    vectors_df = embeddings.select(
        *aliased_columns(id=quoted(id_column), vector=quoted(vector))
    )
    is_valid = """forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))
        AND exists(vector, x -> x <> 0)"""
    digest_expr = "struct(xxhash64(1, vector) AS upper, xxhash64(2, vector) AS lower)"
    vectors_df = vectors_df.selectExpr(
        "*", f"IF({is_valid}, {digest_expr}, NULL) AS digest"
    )

    with ScratchSpace(embeddings.sparkSession) as scratch:
        dedup_aggs = aliased_columns(
            vector="first(vector)", copies="count(*)", first_id="min(id)"
        )
        distinct_df = (
            vectors_df.filter("digest IS NOT NULL").groupBy("digest").agg(*dedup_aggs)
        )
        distinct_df = scratch.materialize(distinct_df, "distinct-vectors")
        num_vectors, max_dim = distinct_df.selectExpr(
            "count(*)", "coalesce(max(size(vector)), 1)"
        ).first()
        block_size = block_size or max(
            1, _BLOCK_BYTES // (8 * (max_dim + _GRID_DIMENSIONS))
        )

        sorted_df = with_row_index(
            _sort_by_grid_cell(distinct_df, max_dim, threshold), "node", scratch
        )
        blocked_df = sorted_df.selectExpr("*", f"node div {block_size} AS block")
        pairs_df = find_candidate_block_pairs(blocked_df, -(-num_vectors // block_size))
        link_counts_df = scratch.materialize(
            _join_blocks(blocked_df, pairs_df, threshold), "link-tallies"
        )
        totals_df = link_counts_df.groupBy("node").agg(
            *aliased_columns(links="sum(links)")
        )
        nodes_df = sorted_df.join(totals_df, "node", "left").selectExpr(
            "node", "digest", "first_id", "copies - 1 + coalesce(links, 0) AS n_links"
        )
        components_df = with_component_ids(
            nodes_df, link_counts_df.select("node", "root")
        )

    digests_df = materialize(vectors_df.drop("vector"), "vector-digests")
    return salted_join(digests_df, components_df, ["digest"], "id", "left").selectExpr(
        f"id AS {quoted(id_column)}",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, id) AS component_id",
        "coalesce(id = coalesce(component_id, id), false) AS kept",
    )


def find_candidate_block_pairs(blocked_df: DataFrame, num_blocks: int) -> DataFrame:
    """Return block pairs (``one`` <= ``other``) with ``point`` bounding boxes at most a cell apart.

    The search runs top-down, so distant intervals are pruned before they are split.
    """
    box_levels = [_bounding_boxes(blocked_df, "block", "point", "point")]
    while num_blocks > 2 ** (_SPLIT_BITS * len(box_levels)):
        box_levels.append(
            _bounding_boxes(
                box_levels[-1], f"shiftright(part, {_SPLIT_BITS})", "low", "high"
            )
        )

    gap_exprs = (
        f"greatest(one_low[{axis}] - other_high[{axis}], other_low[{axis}] - one_high[{axis}], 0)"
        for axis in range(1 + _GRID_DIMENSIONS)
    )
    within_epsilon = (
        f"{' + '.join(f'pow({gap}, 2)' for gap in gap_exprs)} <= {1 + MARGIN}D"
    )
    pairs_df = blocked_df.sparkSession.sql("SELECT 0L AS one, 0L AS other")
    for level_df in reversed(box_levels):
        for side in ("one", "other"):
            first_child = f"shiftleft({side}, {_SPLIT_BITS})"
            children_expr = f"explode(sequence({first_child}, {first_child} + {2**_SPLIT_BITS - 1})) AS {side}"
            boxes_df = level_df.toDF(side, f"{side}_low", f"{side}_high")
            pairs_df = pairs_df.selectExpr(f"* EXCEPT ({side})", children_expr).join(
                boxes_df, side
            )
        pairs_df = pairs_df.filter(f"one <= other AND {within_epsilon}").select(
            "one", "other"
        )
    return pairs_df


def _bounding_boxes(
    df: DataFrame, group_expr: str, low_column: str, high_column: str
) -> DataFrame:
    def corner_expr(agg_func: str, column: str) -> str:
        axes = range(1 + _GRID_DIMENSIONS)
        return (
            f"array({', '.join(f'{agg_func}(get({column}, {axis}))' for axis in axes)})"
        )

    corners = aliased_columns(
        low=corner_expr("min", low_column), high=corner_expr("max", high_column)
    )
    return df.groupBy(*aliased_columns(part=group_expr)).agg(*corners)


def _sort_by_grid_cell(
    distinct_df: DataFrame, max_dim: int, threshold: float
) -> DataFrame:
    """Add ``point``, each vector's grid coordinates in units of epsilon, and sort by grid cell.

    The first coordinate is twice the vector's dimension, so vectors of different dimensions are
    always more than one cell apart.
    """
    axes = _principal_axes(distinct_df, min(max_dim, _MAX_COVARIANCE_WIDTH))
    projection = axes / math.sqrt(2 - 2 * threshold)

    def project_to_grid(vectors: pa.Array) -> list:
        points = np.empty((len(vectors), 1 + projection.shape[1]))
        for indices, unit_vectors in _normalize_by_dimension(vectors):
            points[indices, 0] = 2 * unit_vectors.shape[1]
            points[indices, 1:] = (
                _pad_or_truncate(unit_vectors, len(projection)) @ projection
            )
        offsets = np.arange(len(vectors) + 1) * points.shape[1]
        return [pa.ListArray.from_arrays(offsets, points.ravel())]

    points_df = map_column(
        distinct_df,
        "vector",
        project_to_grid,
        {"point": "array<double>"},
        distinct_df.columns,
    )
    cells_df = points_df.selectExpr("*", "transform(point, x -> floor(x)) AS cell")
    return cells_df.orderBy("cell", "point", "digest").drop("cell")


def _principal_axes(distinct_df: DataFrame, dim: int) -> np.ndarray:
    """Return the leading principal components of the normalized vectors as matrix columns."""

    def accumulate_moments(batches: Batches) -> Batches:
        # Prepend a constant 1 so that one matrix holds the count, sums and cross products.
        moments = np.zeros((dim + 1, dim + 1))
        for batch in batches:
            for _, unit_vectors in _normalize_by_dimension(batch["vector"]):
                augmented = np.insert(_pad_or_truncate(unit_vectors, dim), 0, 1, axis=1)
                moments += augmented.T @ augmented
        yield pa.record_batch(
            {"entry": np.arange(moments.size), "total": moments.ravel()}
        )

    partial_df = map_slices(
        distinct_df.select("vector"), accumulate_moments, "entry bigint, total double"
    )
    entries = (
        partial_df.groupBy("entry").agg(*aliased_columns(total="sum(total)")).toArrow()
    )
    moments = np.zeros((dim + 1, dim + 1))
    moments.put(entries["entry"].to_numpy(), entries["total"].to_numpy())
    scatter = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:]) / max(
        moments[0, 0], 1
    )
    return np.linalg.eigh(scatter).eigenvectors[:, ::-1][:, :_GRID_DIMENSIONS]


def _join_blocks(
    blocked_df: DataFrame, pairs_df: DataFrame, threshold: float
) -> DataFrame:
    """Return the ``links`` count and local ``root`` of each linked ``node``, per block pair."""
    members_expr = "sort_array(collect_list(struct(node, copies, point, vector)))"
    blocks_df = blocked_df.groupBy("block").agg(*aliased_columns(members=members_expr))
    # Force a sort-merge join: Spark estimates a block as one small row and might broadcast them all.
    paired_blocks_df = (
        pairs_df.join(blocks_df.toDF("one", "ones").hint("merge"), "one")
        .join(blocks_df.toDF("other", "others").hint("merge"), "other")
        .selectExpr("IF(one = other, array(ones), array(ones, others)) AS blocks")
    )

    def count_pair_links(batches: Batches) -> Batches:
        for batch in batches:
            for pair in batch["blocks"]:
                yield _count_block_links(pair.values.flatten(), len(pair[0]), threshold)

    return map_slices(
        paired_blocks_df, count_pair_links, "node bigint, links bigint, root bigint"
    )


def _count_block_links(
    members: pa.StructArray, first_block_size: int, threshold: float
) -> pa.RecordBatch:
    """Count links between the two blocks in ``members``, or self-join if there is only one."""
    acc = LinkAccumulator(members.field("copies").to_numpy(), threshold)
    points = members.field("point").flatten().to_numpy().reshape(len(members), -1)
    for indices, unit_vectors in _normalize_by_dimension(members.field("vector")):
        split_at = [np.searchsorted(indices, first_block_size)]
        sides = zip(
            np.split(unit_vectors, split_at),
            np.split(points[indices], split_at),
            np.split(indices, split_at),
        )
        intervals = [Interval(*side) for side in sides if len(side[0])]
        if len(intervals) == 2 or first_block_size == len(members):
            acc.join(intervals[0], intervals[-1])
    nodes = members.field("node").to_numpy()
    linked = np.flatnonzero(acc.links)
    return pa.record_batch(
        {
            "node": nodes[linked],
            "links": acc.links[linked],
            "root": nodes[acc.roots[linked]],
        }
    )


def _normalize_by_dimension(
    vectors: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension and yield each group's indices and L2-normalized float64 matrix."""
    dims = vectors.value_lengths().to_numpy()
    for dim in np.unique(dims):
        indices = np.flatnonzero(dims == dim)
        matrix = (
            vectors.take(indices)
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, dim)
        )
        # Rescale first to avoid overflow or underflow when squaring.
        matrix /= np.abs(matrix).max(axis=1, keepdims=True)
        yield indices, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _pad_or_truncate(matrix: np.ndarray, width: int) -> np.ndarray:
    return np.pad(matrix[:, :width], ((0, 0), (0, max(0, width - matrix.shape[1]))))
