"""Connected components of a graph that is given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .lookups import look_up
from .storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it is linked with; nodes without a link to another are absent.

    ``edges`` has columns ``a`` and ``b``. In turn, every node hands its larger neighbours, then its smaller ones, to the
    smallest node near it, until each component is a star. Rounds grow with the logarithm of the number of nodes. Nodes
    with a large part of all edges do not gather in one task.
    """
    links = stored(edges.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    size, before = links.count(), None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least"), F.count("*").alias("n")).withColumn("least", F.least("a", "least"))
        links = look_up(both, least, "a", 2 * size).where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = links.unionByName(least.where(F.col("least") < F.col("a")).select("a", F.col("least").alias("b"))).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        near = links.join(least, "a")
        links = stored(near.where(F.col("b") != F.col("least")).select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b"))).distinct())
        now = tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if now == before:
            break
        size, before = now[0], now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
