"""Window functions for groups that are too large for one task.

A regular window sends each group to a single task. Here each group is split into *blocks* of
consecutive rows. Every block is aggregated to one summary row, a window over the summaries computes
the carry-over from earlier blocks, and that value is prepended to the block as an extra row.
No task then holds more than one block, or one row per block.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from tickerloom.functions.sql import aliased_columns
from tickerloom.session import ScratchSpace

# About four million ids per block, so the summaries of a trillion rows still fit in one task.
_ID_BLOCK_BITS = 22
# Each block is about 0.017% wide, so under a million cover all positive and negative amounts.
_BLOCKS_PER_DOUBLING = 4096
# monotonically_increasing_id() stores the row offset within a partition in its lower bits.
_ROW_OFFSET_BITS = 33


class BlockSpec(NamedTuple):
    """Specifies how to split groups into blocks."""

    key: str
    """A SQL expression that is non-decreasing in the group's sort order."""

    where: str = "true"
    """A predicate on the group columns. Non-matching groups must be small and are not split."""


def id_block(id_column: str) -> str:
    """Return a block key expression for rows ordered by a unique, sequential id."""
    return f"shiftright({id_column}, {_ID_BLOCK_BITS})"


def with_previous(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    blocks: BlockSpec,
    value: str,
    name: str,
    *,
    sort: bool = False,
) -> DataFrame:
    """Add column ``name`` with the ``value`` of the previous row in the group, like ``lag``.

    If ``sort`` is set, the output is sorted by group (nulls last) and then by ``order``. The window
    and the sort share a single shuffle.
    """
    last_value_expr = f"max_by({value}, struct({', '.join(order)}))"
    lag_template = f"lag({value}) OVER ({{window}})"
    return _apply_blockwise_window(
        df, group, order, blocks, value, name, last_value_expr, lag_template, sort
    )


def with_row_index(df: DataFrame, name: str, scratch: ScratchSpace) -> DataFrame:
    """Add column ``name`` with a consecutive, zero-based index in the current row order.

    The rows are materialized to a scratch table first, so task retries assign the same indices.
    """
    with_ids_df = df.selectExpr("*", "monotonically_increasing_id() AS _place")
    materialized_df = scratch.materialize(with_ids_df, "numbered")
    partition_id = f"int(shiftright(_place, {_ROW_OFFSET_BITS}))"
    row_counts = dict(
        materialized_df.groupBy(*aliased_columns(partition=partition_id))
        .count()
        .collect()
    )
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=0,
    )
    offset_expr = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id}]"
    )
    return materialized_df.selectExpr(
        "* EXCEPT (_place)", f"{offset_expr} + _place % {2**_ROW_OFFSET_BITS} AS {name}"
    )


def compute_value_ranks(df: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Return rank counts for each distinct, non-null numeric ``value`` in each group.

    ``ties`` counts the group's rows with that value and ``below`` those with a smaller one, which
    is enough to derive exact ranks and quantiles. Equal values are aggregated before any shuffle.
    """
    counts_df = (
        df.filter(f"{value} IS NOT NULL")
        .groupBy(*group, value)
        .agg(*aliased_columns(ties="count(*)"))
    )
    log_bucket = f"floor(log2(1 + abs(double({value}))) * {_BLOCKS_PER_DOUBLING})"
    blocks = BlockSpec(f"IF({value} < 0, -{log_bucket}, {log_bucket})")
    prefix_sum_template = "coalesce(sum(ties) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"
    return _apply_blockwise_window(
        counts_df,
        group,
        [value],
        blocks,
        "ties",
        "below",
        "sum(ties)",
        prefix_sum_template,
        False,
    )


def _apply_blockwise_window(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    blocks: BlockSpec,
    value: str,
    name: str,
    block_agg_expr: str,
    window_template: str,
    sort: bool,
) -> DataFrame:
    group_columns = ", ".join(group)
    across_blocks_expr = window_template.format(
        window=f"PARTITION BY {group_columns} ORDER BY _block"
    )
    within_block_expr = window_template.format(
        window=f"PARTITION BY {group_columns}, _block ORDER BY _is_input, {', '.join(order)}"
    )

    blocked_df = df.selectExpr(
        "*", f"IF({blocks.where}, {blocks.key}, NULL) AS _block", "true AS _is_input"
    )
    carryover_df = (
        blocked_df.filter(blocks.where)
        .groupBy(*group, "_block")
        .agg(*aliased_columns(**{value: block_agg_expr}))
        .selectExpr(
            *group, "_block", f"{across_blocks_expr} AS {value}", "false AS _is_input"
        )
    )
    combined_df = blocked_df.unionByName(carryover_df, allowMissingColumns=True)

    range_columns = (
        [asc_nulls_last(column) for column in (*group, "_block")] if sort else []
    )
    if sort:
        combined_df = combined_df.repartitionByRange(*range_columns)
    result_df = combined_df.selectExpr("*", f"{within_block_expr} AS {name}").filter(
        "_is_input"
    )
    if sort:
        result_df = result_df.orderBy(*range_columns, *order)
    return result_df.drop("_block", "_is_input")
