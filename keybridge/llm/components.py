"""Connected components of a table of links, for links that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def _lowest_of_higher(links: DataFrame) -> DataFrame:
    """Every node ties its higher neighbours to the lowest node it knows, itself included."""
    both = links.union(links.select("low", "high")).toDF("node", "other")
    lowest = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("lowest"))
    return both.where("other > node").join(lowest, "node").select(F.col("other").alias("high"), F.col("lowest").alias("low"))


def _lowest_of_lower(links: DataFrame) -> DataFrame:
    """Every node ties its lower neighbours, and itself, to the lowest of them."""
    lowest = links.groupBy("high").agg(F.min("low").alias("lowest"))
    moved = links.join(lowest, "high").select(F.col("low").alias("high"), F.col("lowest").alias("low"))
    return moved.where("high != low").union(lowest)


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of links, a table of two long columns; component: its smallest node.

    Two steps by turns pull each component towards a star around its smallest node; they end after about
    as many rounds as the logarithm of the nodes. Each round is cut off by a checkpoint, which executors
    share, and needs joins on a node only, which Spark can split for nodes with very many links. Null
    links, links of a node to itself and repeated links don't matter.
    """
    first, second = links.columns
    edges = (
        links.where(F.col(first) != F.col(second))
        .select(F.greatest(first, second).alias("high"), F.least(first, second).alias("low"))
        .distinct()
        .checkpoint()
    )
    state = None
    while True:
        edges = _lowest_of_lower(_lowest_of_higher(edges).distinct()).distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.hash("high", "low").cast("long")), F.bit_xor(F.xxhash64("high", "low"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        edges.select("low", "low").distinct()
    )
