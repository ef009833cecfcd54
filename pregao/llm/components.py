"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pregao.llm.tables import stored


def _nearest(links: DataFrame) -> DataFrame:
    """Every link with the smallest neighbour of its ``a``, or ``a`` if smaller."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    return links.join(least.withColumn("m", F.least("a", "m")), "a")


def connected(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``), where the
    component is the smallest node that can be reached.

    Each round ties larger neighbours, then smaller ones, to the smallest node
    in sight, so that chains halve and every component ends as a star. A node
    with very many links is reduced to its minimum before it is shuffled.
    """
    edges = stored(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = edges.union(edges.select("b", "a"))
        large = _nearest(both).filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        near = _nearest(large)
        small = near.select(F.col("b").alias("a"), F.col("m").alias("b")).union(near.select("a", F.col("m").alias("b")))
        new = stored(small.filter("a != b").distinct(), "links")
        changed = new.join(edges, ["a", "b"], "left_anti").limit(1).count()
        edges = new
        if not changed:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct()
    )
