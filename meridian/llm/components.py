"""Connected components of a table of links, by distributed star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.llm.storage import written


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches.

    ``links`` has two columns of comparable node ids; direction and repeats don't matter,
    and a link of a node to itself or to null says nothing. Returns node, component for
    every node of a link between two nodes.

    Each pass ties every node's larger neighbours, then its smaller ones, to its smallest
    neighbour. The links never become more, and after a few passes (their number grows
    with the logarithm of the longest chain) they are stars around the smallest nodes.
    """
    a, b = links.columns[:2]
    edges = written(links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "links")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if now == state or not now[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(edges.select(F.col("v"), F.col("v")).distinct())
        state = now
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = written(large, "links")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = written(small.unionAll(least.select("u", F.col("m").alias("v"))).distinct(), "links")
