"""Where documents may hold one of many short passages: the part that passage scans share.

All of it is DataFrame expressions. A passage that a window of a document resembles has
shingles (runs of five words) in common with it. So only shingles that occur in some
passage are looked up, and each that is found sets a window of the passage's size where
it lies as deep in the window as in the passage. Shingles that no passage has can't bring a window
nearer to any; they count in its size only. A passage of fewer words than a shingle is looked up among the runs of its own length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.llm.storage import written

SHINGLE_WORDS = 5


def _words(text: str) -> str:
    """SQL for the words of a text column: letters and digits without regard to case."""
    return f"array_remove(split(lower(coalesce({text}, '')), '[^\\\\p{{L}}\\\\p{{N}}]+'), '')"


def _shingles(text: str, lengths: list[int]) -> Column:
    """For each length, the hashes of all runs of so many words in a text column, in order, as structs of words and hashes."""
    each = [f"struct({n} as words, if(size(w) < {n}, cast(array() as array<bigint>), transform(sequence(0, size(w) - {n}), i -> xxhash64(slice(w, i + 1, {n})))) as hashes)" for n in lengths]
    # The outer transform gives the words a name, so that they are split once and not for each run.
    return F.expr(f"transform(array({_words(text)}), w -> array({', '.join(each)}))[0]")


def passage_shingles(passages: DataFrame, key: str) -> DataFrame:
    """Each passage's key, its hashes, their number and the words in each; passages without key or words can't be found and are left out."""
    lengths = list(range(1, SHINGLE_WORDS + 1))
    hashed = passages.where(F.col(key).isNotNull()).select(key, _shingles("text", lengths).alias("runs"))
    # The longest runs that the passage has.
    hashed = hashed.select(key, F.expr("try_element_at(filter(runs, r -> size(r.hashes) > 0), -1)").alias("own")).where("own is not null")
    return written(hashed.select(key, F.col("own.hashes").alias("own"), F.size("own.hashes").alias("size"), "own.words"), "passages")


def windows(docs: DataFrame, passages: DataFrame, least_share: float) -> DataFrame:
    """Windows of ``docs`` in which passage shingles make up at least ``least_share`` of a passage's size.

    Returns doc_id, start (in words), size (of the passage), length (shingles that the window
    has there, less at a document's end) and known (hashes of its passage shingles).
    """
    lengths = sorted(r["words"] for r in passages.select("words").distinct().collect()) or [SHINGLE_WORDS]
    places = written(passages.select("words", "size", F.posexplode("own").alias("depth", "hash")).distinct(), "places")
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.inline(_shingles("text", lengths)).alias("words", "all"))
    found = texts.select("doc_id", "text_key", "words", F.size("all").alias("total"), F.posexplode("all").alias("at", "hash")).join(places, ["words", "hash"])
    # Grouped by document, so that a group is never larger than its text.
    by_text = found.groupBy("doc_id", "text_key", "words", "total").agg(
        F.array_sort(F.collect_set(F.struct("at", "hash"))).alias("hits"),
        F.collect_set(F.struct("size", (F.col("at") - F.col("depth")).alias("start"))).alias("windows"),
    )
    each = by_text.select("doc_id", "total", "hits", F.explode("windows").alias("w")).select("doc_id", "total", "hits", "w.size", "w.start")
    known = F.expr("transform(filter(hits, h -> h.at >= start and h.at < start + size), h -> h.hash)")
    length = F.least(F.col("start") + F.col("size"), F.col("total")) - F.greatest("start", F.lit(0))
    return each.select("doc_id", F.greatest("start", F.lit(0)).alias("start"), "size", length.alias("length"), known.alias("known")).where(F.size("known") >= least_share * F.col("size"))


def distinct_windows(found: DataFrame) -> DataFrame:
    """Windows of equal content once, however many documents have them, with the ``window`` that names it."""
    return found.groupBy("window").agg(F.first("size").alias("size"), F.first("length").alias("length"), F.first("known").alias("known"))


def named(found: DataFrame) -> DataFrame:
    return found.withColumn("window", F.xxhash64("size", "length", "known"))


def shared_count(a: str, b: str) -> str:
    """SQL for the number of shingles that two lists share, each as often as it is in both."""
    plain = f"size(array_distinct({a})) = size({a}) or size(array_distinct({b})) = size({b})"
    return f"""if({plain}, size(array_intersect({a}, {b})),
        aggregate(array_intersect({a}, {b}), 0, (n, h) -> n + least(size(filter({a}, x -> x = h)), size(filter({b}, x -> x = h)))))"""
