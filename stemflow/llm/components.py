"""Connected components of a large graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemflow.session import work_root


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node``, ``component`` for every node that is not its component's smallest.

    Alternates two star operations: each node's larger neighbours, then its
    smaller ones, are linked to the smallest id next to it, until every
    component is one star around its smallest node. The number of rounds
    grows with the logarithm of the longest path. Smallest neighbours combine
    before the shuffle, so a node with very many links stays cheap. Null ids
    and links from a node to itself are ignored; an empty table gives an
    empty result.
    """
    work_root(links.sparkSession)
    stars = (links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
             .where("node > component").distinct().checkpoint())
    before = _fingerprint(stars)
    while before[0]:
        stars = _link_smaller(_link_larger(stars)).checkpoint()
        after = _fingerprint(stars)
        if after == before:
            break
        before = after
    return stars


def _link_larger(stars: DataFrame) -> DataFrame:
    both = stars.union(stars.select("component", "node")).toDF("at", "other")
    smallest = both.groupBy("at").agg(F.min(F.least("at", "other")).alias("smallest"))
    return (both.where(F.col("other") > F.col("at")).join(smallest, "at")
            .select(F.col("other").alias("node"), F.col("smallest").alias("component")).distinct())


def _link_smaller(stars: DataFrame) -> DataFrame:
    smallest = stars.groupBy("node").agg(F.min("component").alias("smallest"))
    moved = (stars.join(smallest, "node").where("component > smallest")
             .select(F.col("component").alias("node"), F.col("smallest").alias("component")))
    return moved.union(smallest.toDF("node", "component")).distinct()


def _fingerprint(stars: DataFrame) -> tuple:
    """Row count and an order-free sum of row hashes: equal when no link moved."""
    mixed = F.xxhash64("node", "component").cast("decimal(20,0)")
    return tuple(stars.agg(F.count(F.lit(1)), F.sum(mixed)).first())
