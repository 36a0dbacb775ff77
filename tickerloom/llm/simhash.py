"""Detect near-duplicate texts with SimHash and covering LSH, which has no false negatives.

Each of the 64 bits is assigned a vector of dimension ``radius + 1`` over a small prime field. Each
hash table is assigned such a vector too, and its mask ignores the bits whose vectors are orthogonal
to it. Any ``radius`` vectors have a common orthogonal vector, so for two fingerprints within the
radius, some table ignores all of the differing bits (Pagh, "Locality-sensitive Hashing without
False Negatives", 2016).

A radius of 2 over GF(5) gives 31 tables that each ignore 12 to 14 bits. Only distinct fingerprints
are bucketed, so no bucket can hold more than 2^14 of them, however similar the texts are.
"""

from __future__ import annotations

import itertools
import random
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64
from xxhash import xxh64_intdigest

from tickerloom.functions.sql import aliased_columns, quoted
from tickerloom.llm.columns import as_struct, row_hash, text_or_empty
from tickerloom.llm.components import with_component_ids, with_roots
from tickerloom.llm.tasks import Batches, map_column, map_slices
from tickerloom.operators.keyed import salted_join
from tickerloom.session import materialize

_BITS = 64
_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15


@dataclass(frozen=True)
class SimHash:
    """SimHash configuration, with ``shingle`` words per shingle.

    Two texts match if the Hamming distance between their fingerprints is at most ``radius``. A
    larger prime ``field`` finds the same matches with more tables and smaller buckets.
    """

    shingle: int = 3
    radius: int = 2
    field: int = 5

    def __post_init__(self) -> None:
        is_prime = self.field > 1 and all(
            self.field % factor for factor in range(2, self.field)
        )
        if self.shingle < 1 or self.radius < 0 or not is_prime:
            raise ValueError(
                "A shingle needs a word, a radius is at least 0, a field is prime."
            )

    def fingerprint(self, text: bytes) -> int:
        """Return a signed integer with the bits set in more than half of the shingles' XXH64 hashes.

        The text is split on ASCII whitespace, and only A-Z is lowercased. A text shorter than one
        shingle is treated as a single shingle, and a text with no words returns 0.
        """
        words = text.lower().split()
        shingle_size = min(self.shingle, len(words))
        shingles = map(
            b" ".join,
            zip(
                *(
                    itertools.islice(words, offset, None)
                    for offset in range(shingle_size)
                )
            ),
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, itertools.repeat(_SEED)), "<u8"
        )
        bit_counts = np.zeros(_BITS, np.int64)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
        return np.packbits(2 * bit_counts > len(hashes)).view("<i8").item()

    def masks(self) -> list[int]:
        """Return the mask of compared bits for each hash table, as signed integers."""
        vectors = itertools.product(range(self.field), repeat=self.radius + 1)
        # Scalar multiples give the same mask, so keep only vectors whose first nonzero entry is 1.
        directions = [
            vector for vector in vectors if next(filter(None, vector), 0) == 1
        ]
        random.Random(_SEED).shuffle(directions)
        bit_directions = np.resize(directions, (_BITS, self.radius + 1))
        mask_bits = np.array(directions) @ bit_directions.T % self.field != 0
        return np.unique(np.packbits(mask_bits, axis=1).view("<i8")).tolist()


def simhash_documents(
    documents: DataFrame,
    config: SimHash = SimHash(),
    *,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``keep`` columns and the bigint ``fingerprint`` of its full text."""

    def fingerprint_batch(texts: pa.Array) -> list:
        return [[config.fingerprint(text_bytes) for text_bytes in texts.to_pylist()]]

    bytes_expr = f"binary({text_or_empty(text)})"
    return map_column(
        documents, bytes_expr, fingerprint_batch, {"fingerprint": "bigint"}, keep
    )


def near_duplicate_groups(
    documents: DataFrame,
    config: SimHash = SimHash(),
    *,
    text: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``.

    Matches are transitive, and ``component_id`` is the smallest id in the connected component.
    Null, empty and blank texts have fingerprint 0 and are matched like any other. Duplicate rows
    are preserved. Rows with null ids still connect other rows, and a component with only null ids
    has a null ``component_id``. Other columns are ignored.
    """
    fingerprints_df = _materialize_fingerprints(documents, config, text, id_column)
    nodes_df = fingerprints_df.groupBy("node").agg(*aliased_columns(first_id="min(id)"))
    components_df = with_component_ids(
        nodes_df, _build_edges(fingerprints_df, config)
    ).select("node", "component_id")
    return salted_join(fingerprints_df, components_df, ["node"], "id").selectExpr(
        f"id AS {quoted(id_column)}", "node AS fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    config: SimHash = SimHash(),
    *,
    text: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from :func:`near_duplicate_groups`.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by the text hash
    and then the full row hash, so the result does not depend on row order.
    """
    fingerprints_df = _materialize_fingerprints(documents, config, text, id_column)
    nodes_df = fingerprints_df.groupBy("node").agg(
        *aliased_columns(best="min(struct(id IS NULL, id, digest))")
    )
    canonical_keys_df = (
        with_roots(nodes_df, _build_edges(fingerprints_df, config))
        .groupBy("root")
        .agg(*aliased_columns(best="min(best)"))
        .select(*aliased_columns(key=_row_key("best.id", "best.digest")))
    )
    keyed_df = documents.select(
        *aliased_columns(
            document=as_struct(documents.columns),
            key=_row_key(quoted(id_column), f"xxhash64({text_or_empty(text)})"),
            draw=row_hash(documents, documents.columns),
        )
    )
    # Spark applies this window limit in each task before the shuffle, so duplicates cause no skew.
    ranked_df = keyed_df.selectExpr(
        "*", "row_number() OVER (PARTITION BY key ORDER BY draw) AS copy"
    )
    return (
        ranked_df.filter("copy = 1").join(canonical_keys_df, "key").select("document.*")
    )


def _row_key(id_expr: str, digest_expr: str) -> str:
    # Use a string join key: a struct would be cast for the join, shuffling the texts a second time.
    return f"concat_ws(' ', {digest_expr}, string({id_expr}))"


def _materialize_fingerprints(
    documents: DataFrame, config: SimHash, text: str, id_column: str
) -> DataFrame:
    texts_df = documents.select(
        *aliased_columns(id=quoted(id_column), text=text_or_empty(text))
    )
    hashed_df = texts_df.selectExpr("*", "xxhash64(text) AS digest")
    fingerprints_df = simhash_documents(hashed_df, config, keep=["id", "digest"])
    return materialize(
        fingerprints_df.withColumnRenamed("fingerprint", "node"), "simhashes"
    )


def _build_edges(fingerprints_df: DataFrame, config: SimHash) -> DataFrame:
    """Build edges that give the same connected components as all pairs within the radius."""
    mask_literals = ", ".join(f"{mask}L" for mask in config.masks())
    # Set the partition count explicitly, or Spark would size tasks before the per-table explode.
    num_partitions = int(
        fingerprints_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    buckets_df = (
        fingerprints_df.select("node")
        .distinct()
        .repartition(num_partitions, xxhash64("node"))
        .selectExpr("node", f"explode(array({mask_literals})) AS mask")
        .groupBy("mask", *aliased_columns(compared="node & mask"))
        .agg(*aliased_columns(members="collect_list(node)"))
        .filter("size(members) > 1")
    )

    def build_bucket_edges(batches: Batches) -> Batches:
        for batch in batches:
            forests = (
                _spanning_forest_edges(members.values.to_numpy(), config.radius)
                for members in batch["members"]
            )
            edges = np.array(
                list(set(itertools.chain.from_iterable(forests))), np.int64
            )
            yield pa.record_batch(list(edges.reshape(-1, 2).T), names=["node", "root"])

    return map_slices(
        buckets_df.select("members"), build_bucket_edges, "node bigint, root bigint"
    )


def _spanning_forest_edges(
    members: np.ndarray, radius: int
) -> Iterator[tuple[int, int]]:
    """Yield edges from a bucket's fingerprints to the smallest one reachable within the bucket."""
    unvisited = np.sort(members)
    while len(unvisited) > 1:
        root = unvisited[0].item()
        unvisited = unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            is_within_radius = (
                np.bitwise_count((unvisited ^ frontier.pop()).view(np.uint64)) <= radius
            )
            neighbours = unvisited[is_within_radius].tolist()
            unvisited = unvisited[~is_within_radius]
            frontier += neighbours
            yield from zip(neighbours, itertools.repeat(root))
