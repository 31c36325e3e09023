"""Connected components of an undirected graph held as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.session import stored


def group_edges(members: DataFrame, group_col: str, node_col: str) -> DataFrame:
    """Edges linking every member of a group to the group's smallest member.

    A group of n members yields n edges (a star), never n*(n-1)/2 pairs, and the smallest
    member is found with a partial-then-final aggregation, so a huge group costs no more
    than its size.
    """
    m = members.select(F.col(group_col).alias("_g"), F.col(node_col).alias("_n")).distinct()
    hubs = m.groupBy("_g").agg(F.min("_n").alias("_hub"))
    return m.join(hubs, "_g").select(F.col("_n").alias("src"), F.col("_hub").alias("dst")).filter(
        F.col("src") != F.col("dst")
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component (``id``, ``component``).

    Links are rewired in rounds until a round changes nothing. Each round has two steps: every
    node passes its larger neighbours to its smallest one, then does the same with its smaller
    neighbours. Long chains shrink by a large factor per round, and the links end as one star
    per component. Each round is written to the session's checkpoint folder, so a lost executor
    repeats one round at most.
    """
    links = _round(
        edges.select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b")).filter(
            F.col("a") > F.col("b")
        )
    )
    state = _fingerprint(links)
    while state[0]:
        links = _round(_small_star(_large_star(links)))
        before, state = state, _fingerprint(links)
        if state == before:
            break
    labels = links.select(F.col("a").alias("id"), F.col("b").alias("_hub"))
    return nodes.select("id").distinct().join(labels, "id", "left").select(
        "id", F.coalesce("_hub", "id").alias("component")
    )


def _round(links: DataFrame) -> DataFrame:
    return stored(links.distinct(), "components")


def _fingerprint(links: DataFrame) -> tuple:
    """Number of links and a checksum that does not depend on their order."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node it knows, itself included."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    hubs = both.groupBy("a").agg(F.min("b").alias("_low"))
    return (
        both.filter(F.col("b") > F.col("a"))
        .join(hubs, "a")
        .select(F.col("b").alias("a"), F.least("a", "_low").alias("b"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    hubs = links.groupBy("a").agg(F.min("b").alias("_low"))
    moved = links.join(hubs, "a").filter(F.col("b") > F.col("_low"))
    return moved.select(F.col("b").alias("a"), F.col("_low").alias("b")).unionByName(
        hubs.select("a", F.col("_low").alias("b"))
    )
