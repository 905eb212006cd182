"""Near duplicates by SimHash fingerprints, found in an index sorted by Gray rank.

A fingerprint has a bit set where more than half of the text's shingle hashes have it.
Texts are linked where their fingerprints differ in at most ``RADIUS`` bits.

The 64 bits are cut into five blocks. Two linked fingerprints are equal in two blocks at
least, so that they share one of ten masked patterns: these are the top nodes of the index.
Below a top node fingerprints are sorted by Gray rank, in which neighbours differ in few
bits. Consecutive fingerprints form the nodes of the lower levels; a node is described by
the bits that all of them share. A fingerprint goes down only into nodes whose shared bits
differ from its own in at most ``RADIUS`` places, which leaves out whole groups at a time.

The index is spread over the cluster by ranges of that order, so that a top node with very
many fingerprints is cut into several segments. Each segment is searched where it lies; then
pairs of segments of one top node are searched for links between them, if what their
fingerprints share allows any, by the fingerprints that it allows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.llm.arrow_text import IS_SPACE, LOWER, text_pieces
from meridian.llm.components import connected_components
from meridian.llm.storage import written

SHINGLE_WORDS = 3
SEED = 42
RADIUS = 3
BLOCKS = ((0, 13), (13, 26), (26, 39), (39, 52), (52, 64))
FAN_OUT = 8
# Shingle hashes whose bits are counted at a time, and comparisons made at a time.
COUNTED = 1 << 16
COMPARED = 1 << 20


def fingerprint(text: np.ndarray, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of the shingles, repeats included, of a lower-cased text given as bytes; 0 without words."""
    space = IS_SPACE[text]
    keep = ~space
    keep[1:] |= ~space[:-1]
    joined = np.where(space, np.uint8(0x20), text)[keep]
    joined = joined[int(len(joined) > 0 and joined[0] == 0x20) :]
    ends = np.flatnonzero(np.append(joined, np.uint8(0x20)) == 0x20)
    ends = ends[: len(ends) - int(len(joined) == 0 or joined[-1] == 0x20)]
    if not len(ends):
        return 0
    size = min(words, len(ends))
    starts = np.concatenate([[0], ends[: len(ends) - size] + 1])
    ends, raw, digest, counts = ends[size - 1 :], joined.tobytes(), xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(starts), COUNTED):
        spans = zip(starts[at : at + COUNTED].tolist(), ends[at : at + COUNTED].tolist())
        hashes = np.array([digest(raw[a:b], SEED) for a, b in spans], ">u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(starts)).tobytes())


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """Each row's doc_id and the fingerprint of its text as a signed number."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_pieces(batch.column(1)):
                data = LOWER[data]
                found = np.array([fingerprint(data[a:b], words) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())], np.uint64)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), pa.array(found.view(np.int64))], ["doc_id", "print"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(compute, "doc_id long, print long")


def _masks() -> list[int]:
    """The bits of every two blocks, as signed numbers."""
    both = [sum((1 << b) - (1 << a) for a, b in pair) for pair in combinations(BLOCKS, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in both]


def _gray_rank(column: str):
    """The place of a number among all numbers in reflected Gray order."""
    rank = F.col(column)
    for shift in (1, 2, 4, 8, 16, 32):
        rank = rank.bitwiseXOR(F.shiftrightunsigned(rank, shift))
    return rank


def _levels(prints: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For nodes of 1, 8, 64, ... consecutive fingerprints: which bits they share, and their values."""
    ones, some = prints, prints
    levels = [(np.full(len(prints), ~np.uint64(0)), prints)]
    while len(ones) > 1:
        at = np.arange(0, len(ones), FAN_OUT)
        ones, some = np.bitwise_and.reduceat(ones, at), np.bitwise_or.reduceat(some, at)
        levels.append((~(ones ^ some), ones))
    return levels


def near_pairs(queries: np.ndarray, begins: np.ndarray, ends: np.ndarray, levels: list) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (query, place) at most ``RADIUS`` bits apart, among the places from ``begins`` to ``ends`` of each query."""
    width = ends - begins
    order = np.argsort(width, kind="stable")
    order = order[width[order] > 0]
    while len(order):
        # As many queries at a time as may be compared with all their places.
        most = max(1, int(np.searchsorted(np.cumsum(width[order]), COMPARED, side="right")))
        part, order = order[:most], order[most:]
        level = min(len(levels) - 1, int(np.ceil(np.log(max(2, width[part[-1]])) / np.log(FAN_OUT))))
        low, high = begins[part] // FAN_OUT**level, (ends[part] - 1) // FAN_OUT**level + 1
        while True:
            count = high - low
            query = np.repeat(part, count)
            node = np.arange(len(query)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
            mask, value = levels[level]
            near = np.bitwise_count((queries[query] ^ value[node]) & mask[node]) <= RADIUS
            part, node = query[near], node[near]
            if not level:
                yield part, node
                break
            level -= 1
            low = np.maximum(node * FAN_OUT, begins[part] // FAN_OUT**level)
            high = np.minimum((node + 1) * FAN_OUT, (ends[part] - 1) // FAN_OUT**level + 1)


class _Forest:
    """Ties places together and keeps only the links that tie what was apart."""

    def __init__(self, n: int):
        self.top, self.left, self.right = np.arange(n), [], []

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        while True:
            while (self.top != (above := self.top[self.top])).any():
                self.top = above
            apart = self.top[left] != self.top[right]
            left, right = left[apart], right[apart]
            if not len(left):
                return
            # Every top is tied to a smaller one, by one link, so that no circle arises.
            tops = np.sort(np.stack([self.top[left], self.top[right]]), axis=0)
            upper, first = np.unique(tops[1], return_index=True)
            self.top[upper] = tops[0][first]
            self.left.append(left[first])
            self.right.append(right[first])

    def links(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        none = np.zeros(0, np.int64)
        return ids[np.concatenate([none, *self.left])], ids[np.concatenate([none, *self.right])]


def _within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within one segment, and the members of its first and last top node, which other segments may share."""
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    node, pattern, prints, ids, segment = (table.column(c).to_numpy() for c in ("node", "pattern", "print", "doc_id", "segment"))
    prints = prints.view(np.uint64)
    starts = np.flatnonzero(np.concatenate([[True], (node[1:] != node[:-1]) | (pattern[1:] != pattern[:-1])]))
    ends = np.repeat(np.append(starts[1:], len(node)), np.diff(np.append(starts, len(node))))
    forest = _Forest(len(node))
    for left, right in near_pairs(prints, np.arange(1, len(node) + 1), ends, _levels(prints)):
        forest.add(left, right)
    a, b = forest.links(ids)
    names = ["a", "b", "node", "pattern", "print", "segment"]
    none = pa.nulls(len(a), pa.int64())
    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), none.cast(pa.int32()), none, none, none.cast(pa.int32())], names)
    edge = np.unique(np.concatenate([np.arange(ends[0]), np.arange(starts[-1], len(node))]))
    yield pa.RecordBatch.from_arrays([pa.array(ids[edge]), pa.nulls(len(edge), pa.int64()), *(pa.array(x[edge]) for x in (node, pattern, prints.view(np.int64), segment))], names)


def _between(rows: pd.DataFrame) -> pd.DataFrame:
    """Links between the two segments whose members the rows are."""
    low = (rows["segment"] == rows["low"]).to_numpy()
    prints, ids = rows["print"].to_numpy().view(np.uint64), rows["doc_id"].to_numpy()
    order = np.argsort(rows["rank"].to_numpy()[~low], kind="stable")
    resident, names = prints[~low][order], np.concatenate([ids[low], ids[~low][order]])
    visitors, forest = prints[low], _Forest(len(rows))
    if len(resident):
        for left, right in near_pairs(visitors, np.zeros(len(visitors), np.int64), np.full(len(visitors), len(resident)), _levels(resident)):
            forest.add(left, right + len(visitors))
    return pd.DataFrame(dict(zip("ab", forest.links(names))))


def linked(prints: DataFrame) -> DataFrame:
    """Links (a, b) that tie together all rows of different fingerprints at most ``RADIUS`` bits apart.

    ``prints`` has one row for each fingerprint: doc_id and print. Of the links within a
    segment only as many are returned as it takes to tie its rows together.
    """
    masks = F.array(*[F.struct(F.lit(k).alias("node"), F.lit(m).cast("long").alias("mask")) for k, m in enumerate(_masks())])
    entries = prints.select("doc_id", "print", F.explode(masks).alias("m"))
    entries = entries.select(F.col("m.node").alias("node"), F.col("print").bitwiseAND(F.col("m.mask")).alias("pattern"), _gray_rank("print").alias("rank"), "print", "doc_id")
    order = ["node", "pattern", "rank"]
    spread = entries.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("segment", F.spark_partition_id())
    found = written(spread.mapInArrow(_within, "a long, b long, node int, pattern long, print long, segment int"), "links")
    links = found.where("b is not null").select("a", "b")

    # Only one top node lies on both sides of a border. Those that lie in several segments, and what
    # their members in each have in common:
    members = found.where("b is null").select("node", "pattern", "segment", "print", _gray_rank("print").alias("rank"), F.col("a").alias("doc_id"))
    parts = members.groupBy("node", "pattern", "segment").agg(F.expr("bit_and(print)").alias("ones"), F.expr("~(bit_and(print) ^ bit_or(print))").alias("mask"))
    low, high = parts.alias("low"), parts.alias("high")
    same = (F.col("low.node") == F.col("high.node")) & (F.col("low.pattern") == F.col("high.pattern")) & (F.col("low.segment") < F.col("high.segment"))
    pairs = low.join(high, same & F.expr(f"bit_count((low.ones ^ high.ones) & low.mask & high.mask) <= {RADIUS}"))
    pairs = written(pairs.select("low.node", "low.pattern", F.col("low.segment").alias("low"), F.col("high.segment").alias("high"), F.expr("array(struct(low.segment as segment, high.ones as ones, high.mask as mask), struct(high.segment as segment, low.ones as ones, low.mask as mask))").alias("sides")), "segments")
    sides = pairs.select("node", "pattern", "low", "high", F.inline("sides"))
    meeting = members.join(sides, ["node", "pattern", "segment"]).where(f"bit_count((print ^ ones) & mask) <= {RADIUS}")
    across = meeting.select("low", "high", "segment", "print", "rank", "doc_id").groupBy("low", "high").applyInPandas(_between, "a long, b long")
    return links.unionAll(across)


def near_duplicates_by_fingerprint(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """Group documents whose fingerprints differ in at most three bits, directly or through others.

    Words are separated by white space and compared without regard to the case of A-Z; a text
    of fewer than ``words`` words is one shingle. Returns for every row doc_id, fingerprint (16
    hexadecimal digits) and component_id, the smallest doc_id that it reaches. Null, empty and
    blank texts have the fingerprint zero and are linked like others. A row without doc_id
    ties nothing together; it gets the component of the documents with its fingerprint, or
    null. Where rows repeat a doc_id with different texts, the groups whose smallest doc_id it
    is are one. Other columns are ignored.
    """
    rows = written(fingerprints(docs, words), "fingerprints")
    # Equal fingerprints are one class, which its smallest doc_id stands for.
    classes = written(rows.where("doc_id is not null").groupBy("print").agg(F.min("doc_id").alias("doc_id")), "classes")
    components = connected_components(linked(classes))
    of_class = classes.join(components, classes["doc_id"] == components["node"], "left").select("print", F.coalesce("component", "doc_id").alias("component_id"))
    digits = F.lower(F.lpad(F.hex("print"), 16, "0"))
    return rows.join(of_class, "print", "left").select("doc_id", digits.alias("fingerprint"), "component_id")
