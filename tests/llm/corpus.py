"""Small test corpora and helpers. All texts, including the malformed ones, are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Document = tuple[int | None, str | None]

_SYLLABLES = "th er on an re he in ed nd ha at en es or ing tion ble ly é sch".split()
_COMMON_WORDS = "the of and to in a is that".split()


def generate_text(num_words: int, seed: int) -> str:
    """Generate sentences of synthetic words. Different seeds give unrelated texts."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(_COMMON_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))

    sentences = (
        " ".join(generate_word() for _ in range(min(12, remaining)))
        for remaining in range(num_words, 0, -12)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  WORDS ",
    "?!… — ***",
    "  indented\n\n\tline\r\nends \n x\u00a0 \u2003 y\u0085 z",
    "İstanbul ÉCOLE straße ΣΑΣ ﬁn e\u0301",
    "𝒵𝒵 emoji 🙂🙂 and 電気電気電気 \x00 nul \ufeff mark",
    "<s> </s> <unk> <|endoftext|> a<|endoftext|>b it's they'll 1234567",
    " " * 70 + "after many spaces" + " " * 37,
    "same " * 300,
    "x" * 5000,
]
# Edge-case texts, a very long document, a duplicate row, a duplicate ID and null IDs.
EDGE_CASE_DOCUMENTS: list[Document] = [
    *enumerate(EDGE_CASE_TEXTS),
    (100, generate_text(60_000, seed=100)),
    *[(101, generate_text(40, seed=101))] * 2,
    (102, generate_text(40, seed=102)),
    (102, generate_text(40, seed=103)),
    (None, generate_text(40, seed=104)),
    (None, None),
    (-(2**63), generate_text(40, seed=105)),
]


def table(
    spark: SparkSession, rows: Iterable[tuple], **types: pa.DataType
) -> DataFrame:
    records = [dict(zip(types, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(types)))


def create_documents_df(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset, converting nested lists to tuples."""

    def to_hashable(value: object) -> object:
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(
        map(to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def find_plan_nodes(df: DataFrame, pattern: str) -> list[str]:
    """Return all matches of ``pattern`` in the physical plan."""
    return re.findall(pattern, df._jdf.queryExecution().executedPlan().toString())


def reference_component_ids(
    ids: list[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum ID in each row's connected component. Edges are pairs of row indices."""
    components = [{index} for index in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for index in merged:
                components[index] = merged
    return [
        min((ids[index] for index in component if ids[index] is not None), default=None)
        for component in components
    ]
