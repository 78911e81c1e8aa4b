"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.llm.storage import SavedTable


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its smallest node.

    Rounds alternate between two steps. First every node hands its smallest
    neighbour to its larger neighbours, then to its smaller ones. Paths shorten by
    a constant factor each round, until every node points at its component's
    smallest node. The smallest neighbour is a plain grouped minimum joined back,
    so a node with very many links is combined map-side and its join is split.
    Nodes may have any orderable type. Nulls and links of a node to itself are ignored.
    """
    current = SavedTable(_tidy(links.select("a", "b")), "links")
    state = _state(current.rows)
    while True:
        following = SavedTable(_to_smaller(_to_larger(current.rows)), "links")
        current.remove()
        current, before = following, state
        state = _state(current.rows)
        if state == before:
            return current.rows.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                current.rows.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )


def _tidy(links: DataFrame) -> DataFrame:
    """Each link once, from the larger node ``a`` to the smaller node ``b``."""
    return (
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def _state(links: DataFrame) -> tuple:
    """Number and checksum of the links, which stay the same once nothing changes."""
    checksum = F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))
    return tuple(links.agg(F.count(F.lit(1)), checksum).first())


def _to_larger(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of the node and its neighbours."""
    both = links.union(links.select("b", "a"))
    smallest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return _tidy(both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")))


def _to_smaller(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return _tidy(moved.union(smallest.select("a", F.col("low").alias("b"))))
