"""Bin-pack documents into training sequences, splitting only those that exceed the capacity.

Pieces of equal length are interchangeable, so the packing plan for the whole corpus depends only on
the length histogram. Spark computes the histogram, ranks the pieces within each length, and joins
each rank to its slot in the plan.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tickerloom.functions.sql import aliased_columns
from tickerloom.llm.columns import (
    as_struct,
    row_hash,
    text_or_empty,
    non_conflicting_names,
)
from tickerloom.llm.packing_plan import SequenceRun, plan_sequences
from tickerloom.llm.tasks import map_column
from tickerloom.llm.vocabulary import Vocabulary, load_vocabulary
from tickerloom.llm.words import ID_TYPE, TokenIdCache, pack_ids
from tickerloom.session import materialize

_PIECE_COLUMNS = ("piece", "start", "length", "ids")
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "repeats",
    "first_sequence",
    "first_offset",
)

# Approximate bucket size when ranking pieces of the same length.
_PIECES_PER_BUCKET = 2**10


def chunk_documents(
    documents: DataFrame,
    tokenizer: str,
    capacity: int,
    eos_token_id: int,
    *,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenise each text, append ``eos_token_id``, and split it if it exceeds ``capacity``.

    Returns the ``keep`` columns, ``piece`` (zero-based), ``start`` (token offset in the document),
    ``length`` and ``ids`` (little-endian 32-bit integers). Only the first piece can be shorter than
    the capacity. A null or empty text yields one piece containing ``eos_token_id``. Duplicate rows
    and null ids are preserved, and output columns replace ``keep`` columns of the same name.
    """
    broadcast_encoder = documents.sparkSession.sparkContext.broadcast(
        _Encoder(load_vocabulary(tokenizer))
    )
    bytes_per_id = ID_TYPE.itemsize

    def split_ids(ids: bytes) -> Iterator[bytes]:
        ends = reversed(range(len(ids), 0, -capacity * bytes_per_id))
        return (ids[start:end] for start, end in pairwise([0, *ends]))

    def chunk_batch(texts: pa.Array) -> list:
        eos = eos_token_id.to_bytes(bytes_per_id, "little")
        return [
            [
                list(split_ids(ids + eos))
                for ids in pack_ids(broadcast_encoder.value.encode(texts))
            ]
        ]

    passthrough_struct = as_struct(non_conflicting_names(keep, _PIECE_COLUMNS))
    texts_df = documents.select(
        *aliased_columns(kept=passthrough_struct, text=text_or_empty(text))
    )
    return (
        map_column(texts_df, "text", chunk_batch, {"pieces": "array<binary>"}, ["kept"])
        .selectExpr(
            "kept", "length(pieces[0]) AS first", "posexplode(pieces) AS (piece, ids)"
        )
        .selectExpr(
            "kept.*",
            "piece",
            f"IF(piece = 0, 0, first div {bytes_per_id} + (piece - 1L) * {capacity}) AS start",
            f"length(ids) div {bytes_per_id} AS length",
            "ids",
        )
    )


def pack_pieces(
    pieces_df: DataFrame, capacity: int, num_groups: int = 256
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` within it, based on its ``length``.

    Sequence ids are contiguous from 0, and each sequence is filled from offset 0 without gaps.
    Rounding lengths into ``num_groups`` groups costs at most one sequence per ``num_groups``
    pieces. Rows of equal length are placed by row hash, and each duplicate gets its own position.
    Other columns pass through unless they share a name with the two output columns. Both outputs
    are null for rows whose length is null, below 1 or above the capacity.
    """
    passthrough_cols = non_conflicting_names(
        pieces_df.columns, ["sequence_id", "offset"]
    )
    length_expr = f"IF(length BETWEEN 1 AND {capacity}, bigint(length), 0)"
    hashed_df = pieces_df.select(
        *aliased_columns(
            piece=as_struct(passthrough_cols),
            length=length_expr,
            draw=row_hash(pieces_df, passthrough_cols),
        )
    )
    hashed_df = materialize(hashed_df, "pieces")
    histogram = Counter(dict(hashed_df.groupBy("length").count().collect()))
    ranked_df = _rank_within_length(hashed_df, histogram).alias("ranked")
    del histogram[0]
    slots_df = hashed_df.sparkSession.createDataFrame(
        _build_slot_table(plan_sequences(histogram, capacity, num_groups))
    )

    join_condition = (
        "ranked.length = slots.length AND rank >= first_rank AND rank < end_rank"
    )
    # Safe to broadcast: the plan size scales with the capacity, not the corpus.
    assigned_df = ranked_df.join(
        broadcast(slots_df.alias("slots")), expr(join_condition), "left"
    )
    return assigned_df.selectExpr(
        "piece.*",
        "first_sequence + (rank - first_rank) div repeats AS sequence_id",
        "first_offset + (rank - first_rank) % repeats * slots.length AS offset",
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with the concatenated ``ids`` and piece ``offsets``."""
    by_sequence = packed_df.filter("sequence_id IS NOT NULL").groupBy("sequence_id")
    return by_sequence.agg(
        *aliased_columns(held="sort_array(collect_list(struct(offset, ids)))")
    ).selectExpr(
        "sequence_id",
        "aggregate(held.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        "held.offset AS offsets",
    )


def _rank_within_length(df: DataFrame, histogram: Counter[int]) -> DataFrame:
    """Add a zero-based ``rank`` within each length, using hash buckets to avoid window skew."""
    lengths = range(max(histogram, default=0) + 1)
    bucket_counts = ", ".join(
        str(1 + histogram[length] // _PIECES_PER_BUCKET) for length in lengths
    )
    bucketed_df = df.selectExpr(
        "*", f"pmod(draw, array({bucket_counts})[int(length)]) AS share"
    )
    offset_expr = (
        "sum(count) OVER (PARTITION BY length ORDER BY share) - count AS earlier"
    )
    offsets_df = (
        bucketed_df.groupBy("length", "share")
        .count()
        .selectExpr("length", "share", offset_expr)
    )
    row_number_expr = "row_number() OVER (PARTITION BY length, share ORDER BY draw)"
    return (
        bucketed_df.selectExpr("*", f"{row_number_expr} - 1 AS within")
        .join(offsets_df, ["length", "share"])
        .selectExpr("piece", "length", "earlier + within AS rank")
    )


def _build_slot_table(runs: list[SequenceRun]) -> pa.Table:
    """Build a lookup table mapping each length's rank ranges to sequences and offsets in a run."""
    slots = []
    next_rank = Counter()
    first_sequence = 0
    for run in runs:
        offset = 0
        for length, repeats in run.contents:
            first_rank = next_rank[length]
            next_rank[length] += repeats * run.sequences
            slot = (
                length,
                first_rank,
                next_rank[length],
                repeats,
                first_sequence,
                offset,
            )
            slots.append(dict(zip(_SLOT_COLUMNS, slot)))
            offset += repeats * length
        first_sequence += run.sequences
    return pa.Table.from_pylist(
        slots, pa.schema(dict.fromkeys(_SLOT_COLUMNS, pa.int64()))
    )


class _Encoder:
    """Caching text encoder. Workers reuse broadcast values, so the cache persists across tasks."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary

    @cached_property
    def _known_words(self) -> TokenIdCache:
        return TokenIdCache(self._vocabulary.encode)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words = self._vocabulary.pre_tokens(texts)
        return words.join_ids(self._known_words.lookup(words.dictionary))
