"""Connected components of a graph whose links live in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.sources.checkpoints import saved


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = around.groupBy("a").agg(F.min("b").alias("least"))
    least = saved(least.select("a", F.least("a", "least").alias("least")))
    return around.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them. Needs a > b."""
    least = saved(links.groupBy("a").agg(F.min("b").alias("least")))
    moved = links.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable node (``b``) of every node (``a``) that is linked to a smaller one.

    ``links`` has the columns ``a`` and ``b``, neither null. Alternating star
    steps shorten every path until each node points at its component's
    smallest node, in about as many steps as the logarithm of the longest
    path. The smallest neighbours are saved before they are joined back, so
    that Spark can split the join at a node with very many links. Nodes that are the smallest of their component, or that have no
    link, get no row.
    """
    links = saved(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        found = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            return links
        state = found
        links = saved(_small_star(_large_star(links)))
