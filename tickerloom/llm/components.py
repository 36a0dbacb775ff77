"""Compute connected components of arbitrarily large graphs using only DataFrame operations.

Implements the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). The edge count never grows, and a chain of n nodes converges in about log n
iterations. Minima are computed by aggregation and all joins are salted, so high-degree nodes do
not cause task skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickerloom.functions.sql import aliased_columns
from tickerloom.operators.keyed import salted_join
from tickerloom.session import ScratchSpace, materialize


def with_roots(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add ``root`` to distinct nodes: the smallest ``node`` in each one's connected component.

    ``edges_df`` has two node columns of any orderable type. Edge direction, duplicate edges,
    self-loops and edges with a null endpoint are ignored.
    """
    roots_df = _contract_to_stars(edges_df).selectExpr("high AS node", "low AS root")
    return nodes_df.join(roots_df, "node", "left").selectExpr(
        "* EXCEPT (root)", "coalesce(root, node) AS root"
    )


def with_component_ids(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add ``root`` and ``component_id``, the smallest ``first_id`` in the node's component."""
    rooted_df = materialize(with_roots(nodes_df, edges_df), "rooted-nodes")
    component_ids_df = rooted_df.groupBy("root").agg(
        *aliased_columns(component_id="min(first_id)")
    )
    return salted_join(rooted_df, component_ids_df, ["root"], "node")


def _contract_to_stars(raw_edges_df: DataFrame) -> DataFrame:
    """Return one edge from each non-root node (``high``) to its component's minimum (``low``)."""
    scratch = ScratchSpace(raw_edges_df.sparkSession)
    valid_df = raw_edges_df.toDF("one", "other").filter("one <> other")
    oriented_df = valid_df.selectExpr(
        "greatest(one, other) AS high", "least(one, other) AS low"
    )
    edges_df = scratch.materialize(
        oriented_df.distinct().selectExpr("*", "true AS moved"), "edges"
    )
    while not edges_df.filter("moved").isEmpty():
        edges_df = scratch.materialize(_small_star(_large_star(edges_df)), "edges")
        scratch.release(keep_latest=1)
    return edges_df


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of that node and its neighbours."""
    parents_df = (
        edges_df.groupBy("high")
        .agg(*aliased_columns(parent="min(low)"))
        .toDF("low", "parent")
    )
    return salted_join(edges_df, parents_df, ["low"], "high", "left").selectExpr(
        "high", "coalesce(parent, low) AS low", "parent IS NOT NULL AS moved"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its smallest neighbour."""
    parents_df = edges_df.groupBy("high").agg(*aliased_columns(parent="min(low)"))
    rewired_df = salted_join(edges_df, parents_df, ["high"], "low").selectExpr(
        "IF(low = parent, high, low) AS high",
        "parent AS low",
        "moved OR low <> parent AS moved",
    )
    return rewired_df.groupBy("high", "low").agg(*aliased_columns(moved="any(moved)"))
