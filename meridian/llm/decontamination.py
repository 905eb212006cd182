"""Benchmark items in training documents, by SimHash fingerprints of item-sized windows.

A fingerprint has 64 bits, and those of a window and an item that share four fifths of
their shingles differ in about ten. Fingerprints are cut into one block more than the radius,
so that any two within the radius agree in a whole block: joining on blocks finds all of
them. The similarity of the shingles, each weighted by how often it occurs, then decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.llm.passages import distinct_windows, named, passage_shingles, shared_count, windows
from meridian.llm.storage import written

BITS = 64
# More than four standard deviations above the mean distance at a similarity of 0.8.
RADIUS = 22
SIMILARITY = 0.8


def fingerprint(hashes: str) -> Column:
    """The SimHash of a list of hashes: each bit as in most of them."""
    return F.expr(f"""aggregate(sequence(0, {BITS - 1}), 0L, (f, b) -> f |
        if(2 * aggregate({hashes}, 0L, (n, h) -> n + (shiftright(h, b) & 1L)) > size({hashes}), shiftleft(1L, b), 0L))""")


def blocks(bits: str, radius: int = RADIUS) -> Column:
    """The fingerprint's blocks, one more than the radius, each with its number."""
    edges = [BITS * k // (radius + 1) for k in range(radius + 2)]
    return F.explode(F.array(*[F.struct(F.lit(k).alias("block"), F.shiftrightunsigned(bits, a).bitwiseAND(F.lit((1 << (b - a)) - 1)).alias("value")) for k, (a, b) in enumerate(zip(edges, edges[1:]))]))


def contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Documents that hold a benchmark item, exactly or nearly.

    Returns doc_id, item_id, similarity and start (the word at which the most similar window
    begins), one row for each pair. Null and wordless texts hold nothing, items without text or id
    can't be found, a null doc_id is reported as null, repeated rows are reported once, and
    empty tables give no rows. Other columns are ignored.
    """
    items = passage_shingles(benchmark, "item_id").withColumn("item_bits", fingerprint("own"))
    found = written(named(windows(docs, items.select("own", "size", "words"), similarity)), "windows")
    marked = written(distinct_windows(found).withColumn("bits", fingerprint("known")), "windows")
    left = marked.select("*", blocks("bits").alias("at")).select("*", "at.*").drop("at")
    right = items.select("item_id", "size", "own", "item_bits", blocks("item_bits").alias("at")).select("*", "at.*").drop("at")
    near = left.join(right, ["size", "block", "value"]).where(F.bit_count(F.col("bits").bitwiseXOR(F.col("item_bits"))) <= RADIUS)
    pairs = near.dropDuplicates(["window", "item_id"]).withColumn("shared", F.expr(shared_count("known", "own")))
    pairs = pairs.withColumn("similarity", F.col("shared") / (F.col("length") + F.col("size") - F.col("shared"))).where(F.col("similarity") >= similarity)
    hits = found.select("doc_id", "start", "window").join(pairs.select("window", "item_id", "similarity"), "window")
    best = F.max(F.struct("similarity", (-F.col("start")).alias("less"))).alias("best")
    return hits.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.similarity", (-F.col("best.less")).alias("start"))
