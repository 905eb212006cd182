"""Near duplicates by bottom-k sketches.

A document is the set of hashes of its word shingles, and its sketch the ``SKETCH``
smallest of them. Of two sets with a similarity of 0.8 or more, four fifths of their
joint smallest values are in both, so that runs of three successive retained values
recur in both sketches: such a run is the key of an inverted list. For sets that are
retained whole this is certain, for larger ones it fails once in thirty million pairs.

In each list all members are first compared with one hub, the member that shares most
lists, which ties a large family of copies together without all its pairs. Members that
this leaves apart are then compared with those whose differences from the hub they share.
The similarity to a hub is first estimated from the union of the two sketches; every link
is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.llm.arrow_text import LOWER, mix, shingle_hashes, span_hashes, text_pieces, word_spans
from meridian.llm.components import connected_components
from meridian.llm.storage import written

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
SKETCH = 48
# How far an estimate from two sketches may lie below the true similarity: five standard deviations.
SLACK = 0.29


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """Ids and sorted distinct shingle hashes (63 bits) of the texts."""
    for batch in batches:
        for first, end, data, offsets in text_pieces(batch.column(1)):
            data = LOWER[data]
            starts, ends, at = word_spans(data, offsets)
            hashes = span_hashes(data, starts, ends)
            yield batch.column(0).slice(first, end - first), [np.unique(shingle_hashes(hashes[a:b], words) >> np.uint64(1)).view(np.int64) for a, b in zip(at[:-1], at[1:])]


def _lists(rows: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(rows) if rows else np.zeros(0, np.int64)))


def _keys(sketch: np.ndarray) -> np.ndarray:
    """Hashes of the runs of three successive values, of two as well in sets so small that no run of three need be shared."""
    s = sketch.view(np.uint64)
    runs = [mix(mix(mix(s[:-2]) + s[1:-1]) + s[2:])] if len(s) > 2 else []
    if 3 < len(s) < 6:
        runs.append(mix(mix(s[:-1]) + s[1:]))
    return np.unique(np.concatenate(runs)).view(np.int64) if runs else np.zeros(0, np.int64)


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """Each row's doc_id, set size, digest of the whole set, sketch and list keys."""

    def sketch(batches):
        for ids, sets in _sets(batches, words):
            kept = [s[:SKETCH] for s in sets]
            digests = [(int(s.view(np.uint64).sum(dtype=np.uint64)), int(mix(s.view(np.uint64)).sum(dtype=np.uint64))) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array([len(s) for s in sets], pa.int64()), pa.array([f"{a:016x}{b:016x}" if len(s) else None for (a, b), s in zip(digests, sets)], pa.string()), _lists(kept), _lists([_keys(k) for k in kept])],
                ["doc_id", "n_shingles", "digest", "sketch", "keys"],
            )

    schema = "doc_id long, n_shingles long, digest string, sketch array<long>, keys array<long>"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(sketch, schema)


def _full_sets(docs: DataFrame, words: int) -> DataFrame:
    def full(batches):
        for ids, sets in _sets(batches, words):
            yield pa.RecordBatch.from_arrays([ids, _lists(sets)], ["doc_id", "shingles"])

    return docs.mapInArrow(full, "doc_id long, shingles array<long>")


def _estimate(a: str, b: str):
    """The similarity of two sets by the smallest values of their sketches' union."""
    union = f"slice(array_sort(array_union({a}, {b})), 1, {SKETCH})"
    return F.expr(f"transform(array({union}), u -> size(array_intersect(u, array_intersect({a}, {b}))) / size(u))[0]")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y"))
    shared = F.size(F.array_intersect("x", "y"))
    return pairs.join(left, "a").join(right, "b").where(100 * shared >= percent * (F.size("x") + F.size("y") - shared)).select("a", "b")


def _apart(with_hub: DataFrame, sets: DataFrame, tied: DataFrame, percent: int) -> DataFrame:
    """Pairs of documents with a common hub that may be linked though the hub doesn't tie them.

    All members of a hub put their shingles in one order: those that the hub lacks first. Two
    similar sets share a value early in any such order. A document that is not like the hub
    begins with shingles of its own, so that it meets only those that have these as well, and
    where two meet tells how much they can share at most.
    """
    tied = tied.withColumnRenamed("node", "doc_id")
    hubs = with_hub.select(F.col("b").alias("hub")).distinct()
    members = with_hub.select(F.col("a").alias("doc_id"), F.col("b").alias("hub")).unionAll(hubs.select(F.col("hub").alias("doc_id"), "hub"))
    members = members.join(tied, "doc_id", "left").join(tied.select(F.col("doc_id").alias("hub"), F.col("component").alias("centre")), "hub", "left")
    members = members.select("doc_id", "hub", F.coalesce("component", "doc_id").alias("component"), F.coalesce("centre", "hub").alias("centre"))
    open_hubs = members.where("component != centre").select("hub").distinct()
    both = (
        members.join(open_hubs, "hub", "left_semi")
        .join(sets.select("doc_id", F.col("shingles").alias("own")), "doc_id")
        .join(sets.select(F.col("doc_id").alias("hub"), F.col("shingles").alias("central")), "hub")
    )
    ordered = F.concat(F.array_except("own", "central"), F.array_intersect("own", "central"))
    size = F.size("own")
    early = F.slice(ordered, F.lit(1), (size - F.ceil(size * percent / 100) + 1).cast("int"))
    # Small bitmaps of what a document lacks of the hub and has beside it: what two documents lack
    # or have together is at least as much as their bitmaps have bits, which bounds what they share.
    def bitmap(name: str, values: str) -> list:
        return [F.expr(f"aggregate({values}, 0L, (m, h) -> m | if(h & 3 = {k}, shiftleft(1L, cast(shiftright(h, 2) & 63 as int)), 0L))").alias(f"{name}{k}") for k in range(4)]

    lacks = bitmap("lacks", "array_except(central, own)") + bitmap("has", "array_except(own, central)")
    extra = F.size(F.array_except("own", "central")).alias("extra")
    far = (F.col("component") != F.col("centre")).alias("far")
    # Computed before the shingles are laid out in rows, so once for each document and hub.
    both = both.select("doc_id", "hub", "component", far, size.alias("size"), F.size("central").alias("hub_size"), extra, *lacks, early.alias("early"))
    places = written(both.select("*", F.posexplode("early").alias("before", "value")).drop("early"), "places")
    x, y = places.where("far").alias("x"), places.alias("y")
    after = F.least(F.col("x.size") - F.col("x.before"), F.col("y.size") - F.col("y.before"))

    def together(name: str):
        return sum((F.bit_count(F.col(f"x.{name}{k}").bitwiseOR(F.col(f"y.{name}{k}"))) for k in range(4)), F.lit(0))

    beside = F.least("x.extra", "y.extra", F.col("x.extra") + F.col("y.extra") - together("has"))
    most = F.least(after, F.col("x.hub_size") - together("lacks") + beside)
    met = (
        (F.col("x.hub") == F.col("y.hub"))
        & (F.col("x.value") == F.col("y.value"))
        & (F.col("x.component") != F.col("y.component"))
        & (~F.col("y.far") | (F.col("x.doc_id") < F.col("y.doc_id")))
        & ((100 + percent) * most >= percent * (F.col("x.size") + F.col("y.size")))
    )
    return x.join(y, met).select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct()


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Group documents that are linked by a Jaccard similarity of at least ``percent`` / 100 (80 or more).

    Words are separated by white space and compared without regard to the case of A-Z; a
    text of fewer than ``words`` words is one shingle. Returns for every row doc_id,
    n_shingles, component_id (the smallest doc_id that it reaches) and kept (whether that
    is its own). Null and wordless texts have no shingles and are linked with nothing; a row
    without doc_id has no component and is kept; rows that repeat a doc_id share its
    component. Other columns are ignored.
    """
    if percent < 80:
        raise ValueError("the sketches find similarities of 80 percent or more")
    least = percent / 100 - SLACK
    rows = written(sketches(docs, words), "sketches")
    named = rows.where("doc_id is not null and digest is not null")

    # Equal sets are one class, which its smallest doc_id stands for.
    classes = named.groupBy("digest").agg(F.min("doc_id").alias("class"))
    heads = named.join(classes.select(F.col("class").alias("doc_id")), "doc_id", "left_semi")

    # Inverted lists of two members or more; the member whose lists are longest is a list's hub.
    postings = heads.select("doc_id", F.explode("keys").alias("key"))
    sizes = postings.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    members = written(postings.join(sizes, "key"), "lists")
    weights = members.groupBy("doc_id").agg(F.sum("size").alias("weight"))
    members = members.join(weights, "doc_id")
    hubs = members.groupBy("key").agg(F.max(F.struct("weight", (-F.col("doc_id")).alias("id"))).alias("hub")).select("key", (-F.col("hub.id")).alias("hub"))
    members = written(members.join(hubs, "key").select("key", "doc_id", "hub"), "lists")

    listed = weights.select("doc_id")
    sketched = written(heads.join(listed, "doc_id", "left_semi").select("doc_id", "n_shingles", "sketch", "keys"), "sketches")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(listed, "doc_id", "left_semi")
    sets = written(_full_sets(texts, words), "shingles")

    # All members with their hub.
    with_hub = members.where("doc_id != hub").select(F.col("doc_id").alias("a"), F.col("hub").alias("b")).distinct()
    left = sketched.select(F.col("doc_id").alias("a"), F.col("sketch").alias("x"))
    right = sketched.select(F.col("doc_id").alias("b"), F.col("sketch").alias("y"))
    with_hub = written(with_hub.join(left, "a").join(right, "b").select("a", "b", _estimate("x", "y").alias("near")), "pairs")
    links = written(_confirmed(with_hub.where(F.col("near") >= least), sets, percent), "links")
    links = links.unionAll(_confirmed(_apart(with_hub, sets, connected_components(links), percent), sets, percent))
    components = connected_components(links)

    found = (
        rows.select("doc_id", "n_shingles", "digest")
        .join(classes, "digest", "left")
        .join(components.select(F.col("node").alias("class"), "component"), "class", "left")
    )
    component = F.coalesce("component", "class", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))
