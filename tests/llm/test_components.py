"""Test connected components against a reference implementation."""

import random
from itertools import pairwise

import pyarrow as pa

from tests.llm.corpus import reference_component_ids, table
from tickerloom.llm.components import with_roots


def test_components_match_reference_for_chain_star_cycles_and_degenerate_edges(spark):
    rng = random.Random(0)
    chain = list(pairwise(rng.sample(range(60), 60)))
    star = [(299, leaf) for leaf in range(100, 299)]
    random_edges = [
        (rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(70)
    ]
    edges = [*chain, *star, *star, *random_edges, (70, 70)]
    edges_df = table(
        spark, [*edges, (71, None), (None, 72)], one=pa.int64(), other=pa.int64()
    )

    roots_df = with_roots(spark.range(400).toDF("node"), edges_df)

    assert dict(roots_df.collect()) == dict(
        enumerate(reference_component_ids(list(range(400)), edges))
    )
