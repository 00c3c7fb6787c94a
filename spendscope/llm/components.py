"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.session import materialize


def _stars(links: DataFrame, larger_only: bool) -> DataFrame:
    """Links the neighbours of every node to the smallest node among them and itself.

    The smallest ones are written first, as Spark splits the partition of a node with
    very many links only in a join between plain tables.
    """
    if larger_only:
        links = links.union(links.select("b", "a"))
        nodes = materialize(links.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least")), "least_neighbours")
        moved = links.where("b > a").join(nodes, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        nodes = materialize(links.groupBy("a").agg(F.min("b").alias("least")), "least_neighbours")
        moved = links.join(nodes, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        moved = moved.union(nodes.select("a", F.col("least").alias("b")))
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the links ``a``, ``b``.

    Each turn links all larger neighbours, then all smaller ones, to the least
    node near them, until every component is a star. The number of turns grows
    with the logarithm of the longest chain. Neighbourhoods are only ever summed
    up, never gathered, and every turn is written to the shared folder.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    links = materialize(links, "links")
    before = None
    while True:
        # A star's leaves have one link each, and no centre is a leaf.
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        links = materialize(_stars(links, larger_only=True), "links")
        links = materialize(_stars(links, larger_only=False), "links")
