"""Connected components of a link table, by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.sources.tables import cut


def _least(links: DataFrame) -> DataFrame:
    """Each node's least neighbour; pre-aggregated, so a hub needs no task of its own."""
    return links.groupBy("a").agg(F.min("b").alias("least"))


def _link_larger(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the least of the node and its neighbours."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return (both.where("b > a").join(_least(both), "a")
            .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())


def _link_smaller(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the least of them."""
    least = _least(links)
    moved = links.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The least node reachable from each node that has a link: (node, component).

    ``links`` has columns ``a`` and ``b``; direction, repeats and self-links don't
    matter. Each round links larger neighbours, then smaller ones, to a node's least
    neighbour. That keeps the components, never adds links, and ends when every node is
    linked to the least node of its component.
    """
    ordered = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    current = cut(links.where("a <> b").select(*ordered).distinct())
    before = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before = state
        current = cut(_link_smaller(_link_larger(current)))
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
