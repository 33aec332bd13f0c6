"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """One row (node, component) for every node that a link names.

    ``component`` is the smallest node that can be reached.  Links may repeat, point either
    way or join a node to itself; rows with a null end are ignored.  Each turn sends every
    node's neighbours to the smallest node near it, first the larger ones and then the
    smaller ones, until no link changes, which takes few turns even for long chains.  Every
    turn is checkpointed, so a lost executor costs no more than one turn.

    Nothing is gathered by node: a hub's smallest neighbour comes from a partial aggregate
    and returns through a join, which Spark can split when it is skewed.
    """
    edges = (
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull())
        .distinct()
        .checkpoint()
    )
    before = None
    while True:
        edges = _small_star(_large_star(edges)).checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    nodes = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return nodes.where("node <> component").unionByName(roots)


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node among it and its neighbours."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
    # A self-link keeps a lone node, or the root of a star, in the table.
    return (
        both.where("v >= u")
        .join(least, "u")
        .select(F.col("v").alias("u"), F.col("least").alias("v"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node's smaller neighbours, and the node, to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("least"))
    moved = edges.join(least, "u")
    return (
        moved.select(F.col("v").alias("u"), F.col("least").alias("v"))
        .unionByName(least.select("u", F.col("least").alias("v")))
        .distinct()
    )
