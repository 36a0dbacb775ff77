"""Deduplication, aggregation and joins for data with skewed keys.

Deduplication uses aggregates instead of windows: partial aggregation runs before the shuffle,
so a hot key shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

from tickerloom.functions.sql import aliased_columns, all_not_null

# A salted key has at most 2^14 rows.
_JOIN_BLOCK_BITS = 14
_NUM_SALTS = 1024


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the first row for each key, ordered by the ``order`` columns."""
    return _deduplicate_by_key(df, key, order, "min_by")


def last_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row for each key, ordered by the ``order`` columns."""
    return _deduplicate_by_key(df, key, order, "max_by")


def select_new_rows(
    incoming_df: DataFrame,
    existing_df: DataFrame,
    key: Sequence[str],
    *order: str,
    day: str | None = None,
) -> DataFrame:
    """Return incoming rows that can be inserted without violating a unique constraint on ``key``.

    Each new key keeps its first row by the ``order`` columns. As in SQL, a key containing a null
    never conflicts, so all such rows are kept and skip the shuffle.

    If ``day`` names a date column in the key, ``existing_df`` must be the table's
    :func:`build_day_bitmaps` output, and existing keys are filtered out before deduplication.
    """
    key_not_null = all_not_null(key)
    if day:
        unmatched_df = _anti_join_day_bitmaps(
            incoming_df.filter(key_not_null), existing_df, key, day
        )
        new_df = first_per_key(unmatched_df, key, order)
    else:
        deduplicated_df = first_per_key(incoming_df.filter(key_not_null), key, order)
        new_df = deduplicated_df.join(
            existing_df.selectExpr(*key), list(key), "left_anti"
        )
    return new_df.unionByName(incoming_df.filter(f"NOT {key_not_null}"))


def blockwise_join(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], id_column: str
) -> DataFrame:
    """Join the distinct rows of a possibly skewed ``df`` to a lookup with one row per key.

    Rows with the same id must be exact duplicates. Each key is salted with the blocks of
    consecutive ids it occurs in, so lookup rows are replicated only as much as their key needs.
    """
    blocked_df = df.selectExpr(
        "*", f"shiftright({id_column}, {_JOIN_BLOCK_BITS}) AS _block"
    )
    salted_lookup_df = (
        blocked_df.selectExpr(*key, "_block").distinct().join(lookup_df, list(key))
    )
    return blocked_df.distinct().join(salted_lookup_df, [*key, "_block"]).drop("_block")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join a possibly skewed ``df`` to a lookup with few rows per key by salting the join key.

    The ``salt_by`` expression is hashed into 1,024 salts. Lookup rows are replicated only for the
    salts that occur for their key, so rare keys add no needless copies. ``how`` is ``inner``,
    ``left``, ``left_semi`` or ``left_anti``. Keys containing a null never match.
    """
    salted_df = df.selectExpr(
        "*", f"int(pmod(xxhash64({salt_by}), {_NUM_SALTS})) AS _salt"
    )
    salts_df = salted_df.groupBy(*key).agg(*aliased_columns(_salt="collect_set(_salt)"))
    salted_lookup_df = lookup_df.join(salts_df, list(key)).withColumn(
        "_salt", explode("_salt")
    )
    return salted_df.join(salted_lookup_df, [*key, "_salt"], how).drop("_salt")


def join_aggregate(
    df: DataFrame, aggregate_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to an aggregate grouped by the same key.

    A plain join would reuse the aggregate's partitioning, so Spark could neither detect that it is
    small enough to broadcast nor split a skewed partition. Wrapping the join key in a struct forces
    a separate shuffle of the aggregate, which enables both. The join is null-safe.
    """
    struct_key = f"struct({', '.join(key)}) AS _key"
    lookup_df = aggregate_df.selectExpr("*", struct_key).drop(*key)
    return df.selectExpr("*", struct_key).join(lookup_df, "_key", how).drop("_key")


def build_id_bitmaps(df: DataFrame, key: Sequence[str], id_column: str) -> DataFrame:
    """Encode each key's distinct ids as ``bits`` bitmaps, one per ``word`` of 64 consecutive ids.

    Summing ``bit_count(bits)`` gives an exact distinct count. Sequential ids compress by up to 64x
    before the shuffle, and bitmaps from different batches can be merged with ``bit_or``.
    """
    grouped = df.groupBy(*key, *aliased_columns(word=f"shiftright({id_column}, 6)"))
    return grouped.agg(
        *aliased_columns(bits=f"bit_or(shiftleft(1L, int({id_column} & 63)))")
    )


def build_day_bitmaps(
    df: DataFrame, key: Sequence[str], day: str, *, dense: bool
) -> DataFrame:
    """Encode the key's date column ``day`` as a ``bits`` bitmap within a 64-day ``word``.

    Set ``dense`` for closely spaced dates, such as trading days, to merge each word into one row.
    """
    series_key = [name for name in key if name != day]
    epoch_day = f"unix_date({day})"
    if dense:
        return build_id_bitmaps(df, series_key, epoch_day)
    bit_mask = f"shiftleft(1L, {epoch_day} & 63)"
    return df.select(
        *series_key, *aliased_columns(word=f"shiftright({epoch_day}, 6)", bits=bit_mask)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _anti_join_day_bitmaps(
    incoming_df: DataFrame, bitmaps_df: DataFrame, key: Sequence[str], day: str
) -> DataFrame:
    join_key = [*(name for name in key if name != day), "word"]
    epoch_day = f"unix_date({day})"
    # Prefixing the join key with a hash speeds up the sort. It also forces a separate shuffle of
    # the merged bitmaps, so Spark can broadcast them or split a skewed partition.
    hash_expr = f"xxhash64({', '.join(join_key)}) AS _lead"
    hashed_df = incoming_df.selectExpr(
        "*", f"shiftright({epoch_day}, 6) AS word"
    ).selectExpr("*", hash_expr)
    keys_match = " AND ".join(
        f"offer.{name} = taken.{name}" for name in ["_lead", *join_key]
    )
    already_exists = expr(f"{keys_match} AND bit_get(taken.bits, {epoch_day} & 63) = 1")
    bitmaps_df = bitmaps_df.selectExpr("*", hash_expr).alias("taken")
    return (
        hashed_df.alias("offer")
        .join(bitmaps_df, already_exists, "left_anti")
        .select(incoming_df.columns)
    )


def _deduplicate_by_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str], agg_func: str
) -> DataFrame:
    value_columns = ", ".join(f"`{name}`" for name in df.columns if name not in key)
    agg_expr = f"{agg_func}(struct({value_columns}), struct({', '.join(order)}))"
    return (
        df.groupBy(*key)
        .agg(*aliased_columns(chosen=agg_expr))
        .selectExpr(*key, "chosen.*")
    )
