"""Connected components of a graph of 64-bit nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.loads import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` holds pairs ``a, b`` in any order. Returns ``node, label``. Each round links every
    node's neighbours to the smallest node among them, first the larger ones and then the
    smaller ones, which keeps the components and turns each into a star around its smallest
    node. The minima are written before they are joined, so a hub's links are split over tasks.
    """
    links = materialize(_ordered(links))
    state = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Larger neighbours move to the smallest node known at ``a``.
        links = _ordered(_to_smallest(both).filter("b > a").select(F.col("low").alias("a"), "b"))
        # Smaller neighbours, and the node itself, move to the smallest of them.
        down = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
        near = _to_smallest(down)
        links = materialize(_ordered(
            near.select(F.col("low").alias("a"), "b")
            .union(near.select(F.col("low").alias("a"), F.col("a").alias("b")))))
        found = links.agg(F.count("*"), F.sum(F.col("a").cast("decimal(38,0)")),
                          F.countDistinct("b")).first()
        if found == state and found[0] == found[2]:
            break
        state = found
    return links.select(F.col("b").alias("node"), F.col("a").alias("label")).union(
        links.select(F.col("a").alias("node"), F.col("a").alias("label")).distinct())


def _ordered(links: DataFrame) -> DataFrame:
    return links.filter("a != b").select(F.least("a", "b").alias("a"),
                                         F.greatest("a", "b").alias("b")).distinct()


def _to_smallest(links: DataFrame) -> DataFrame:
    low = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return links.join(materialize(low), "a")
