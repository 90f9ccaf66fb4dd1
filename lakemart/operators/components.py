"""Connected components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.operators.joins import join_aggregated
from lakemart.session import checkpoint


def connected_components(pairs: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its component's ``smallest`` ID, ignoring self-loops.

    Uses the alternating large-star and small-star algorithm of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014): the number of edges never grows, and the number of iterations is
    polylogarithmic in a component's size.
    """
    pairs = pairs.toDF("one", "other")
    edges = checkpoint(
        _to_directed_edges(
            pairs, F.greatest("one", "other"), F.least("one", "other")
        ).distinct()
    )
    while not _has_converged(edges):
        edges = checkpoint(_small_star(checkpoint(_large_star(edges))).distinct())
    return (
        edges.select(F.explode(F.array("node", "neighbour")), "neighbour")
        .toDF("node", "smallest")
        .distinct()
    )


def group_by_shared_link(memberships: DataFrame, member: str, link: str) -> DataFrame:
    """Group members that share a ``link``, directly or transitively.

    Returns ``member``, ``group_id`` (the group's smallest member) and ``group_size`` for every
    member that is linked to another.
    """
    # Connect each member to its link's smallest member, which needs one edge per member rather than per pair.
    edges = _with_min_neighbour(
        memberships.select(link, member).dropna().toDF("node", "neighbour")
    )
    members = connected_components(edges.select("neighbour", "smallest")).toDF(
        member, "group_id"
    )
    group_sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return join_aggregated(members, group_sizes, "group_id", "inner").select(
        member, "group_id", "group_size"
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return join_aggregated(
        edges,
        edges.groupBy("node").agg(F.min("neighbour").alias("smallest")),
        "node",
        "inner",
    )


def _to_directed_edges(df: DataFrame, larger: Column, smaller: Column) -> DataFrame:
    """Build edges from the larger node to the smaller, dropping self-loops."""
    return df.filter(larger != smaller).select(
        larger.alias("node"), smaller.alias("neighbour")
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "inline(array(struct(node, neighbour), struct(neighbour AS node, node AS neighbour)))"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = (
        edges.groupBy("node").agg(F.min("neighbour")).toDF("neighbour", "smallest")
    )
    return _to_directed_edges(
        join_aggregated(edges, min_neighbours, "neighbour"),
        F.col("node"),
        F.coalesce("smallest", "neighbour"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = F.when(
        F.col("neighbour") == F.col("smallest"), F.col("node")
    ).otherwise(F.col("neighbour"))
    return _to_directed_edges(
        _with_min_neighbour(edges), source_node, F.col("smallest")
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    is_unconverged = F.expr("bool_or(neighbour < node) AND count(*) > 1").alias(
        "unsettled"
    )
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(is_unconverged)
        .filter("unsettled")
        .isEmpty()
    )
