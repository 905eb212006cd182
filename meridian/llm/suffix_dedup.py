"""Repeated passages across documents, by a distributed merge sort of suffixes.

A passage of ``WINDOW`` bytes is repeated if a document with a smaller id has it too. Each
window has an anchor, the place of its smallest hash of ``GRAM`` bytes, so that equal windows
have equal anchors, and successive windows mostly share theirs. Only anchors whose gram
occurs in two documents are looked into. What is sorted are the suffixes that begin at these
anchors, as far as their windows reach, each followed by the text before it, read backwards.

Tasks sort the suffixes of a block of documents and exchange them front-coded: each as the
length of the prefix it shares with the one before and the rest. Sorted runs are merged by a
loser tree that keeps the known common prefixes and compares only what follows them. In the
merged order the common prefixes tell which windows are equal from their anchor on; of these,
the ones that are also equal before it are repeats of each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.llm.arrow_text import mix, text_pieces
from meridian.llm.storage import written

WINDOW = 50
GRAM = 16
# A suffix has this many bytes before its anchor at most, and in all, with the lengths of both parts.
BEFORE = WINDOW - GRAM
WIDTH = WINDOW + BEFORE + 2
# Blocks of documents for each bucket of suffixes, which bounds what one task merges.
BLOCKS_A_BUCKET = 16
# Stands for a missing doc_id: such a document is compared as the last one.
NAMELESS = 2**63 - 1
BLOCKS_SCHEMA = "block long, docs binary, offsets binary, text binary"
GRAMS_SCHEMA = "bucket long, block long, grams binary"
RUNS_SCHEMA = "bucket long, block long, shared binary, rest binary, docs binary"
FOUND_SCHEMA = "block long, bucket long, found binary"
RESULT_SCHEMA = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def segments(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First and last start of the successive windows that share an anchor, the anchor and its gram's hash."""
    n = len(data) - WINDOW + 1
    none = np.zeros(0, np.int64)
    if n <= 0:
        return none, none, none, none.astype(np.uint64)
    padded = np.concatenate([data, np.zeros(GRAM, np.uint8)])
    word = np.ndarray((len(data) - GRAM + 1 + 8,), "<u8", padded.tobytes(), strides=(1,)).copy()
    gram = mix(mix(word[: len(data) - GRAM + 1]) + word[8 : len(data) - GRAM + 9])
    least = (gram & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(gram), dtype=np.uint64)
    reach, width = 1, BEFORE + 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < width:
        least = np.minimum(least[: -(width - reach)], least[width - reach :])
    anchors = (least[:n] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    ends = np.repeat(offsets[1:], np.diff(offsets))[:n]
    starts = np.flatnonzero(np.arange(n) + WINDOW <= ends)
    if not len(starts):
        return none, none, none, none.astype(np.uint64)
    cut = np.flatnonzero((np.diff(anchors[starts]) != 0) | (np.diff(starts) != 1)) + 1
    first, last = starts[np.concatenate([[0], cut])], starts[np.concatenate([cut, [len(starts)]]) - 1]
    return first, last, anchors[first], mix(gram[anchors[first]])


def suffix_rows(data: np.ndarray, first: np.ndarray, last: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """A row of ``WIDTH`` bytes for each segment: the text from its anchor on, the text before it backwards, both lengths."""
    after, before = last + WINDOW - anchors, anchors - first
    padded = np.concatenate([np.zeros(BEFORE, np.uint8), data, np.zeros(WINDOW, np.uint8)])
    rows = np.empty((len(first), WIDTH), np.uint8)
    rows[:, :WINDOW] = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[anchors + BEFORE]
    rows[:, WINDOW:-2] = np.lib.stride_tricks.sliding_window_view(padded, BEFORE)[anchors][:, ::-1]
    rows[:, :WINDOW][np.arange(WINDOW) >= after[:, None]] = 0
    rows[:, WINDOW:-2][np.arange(BEFORE) >= before[:, None]] = 0
    rows[:, -2], rows[:, -1] = before, after
    return rows


def as_strings(rows: np.ndarray) -> np.ndarray:
    """Each row as one byte string. Full suffixes end in a length that is never zero, so none is cut short."""
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()


def shared_prefixes(rows: np.ndarray) -> np.ndarray:
    """How many first bytes each row has in common with the one before."""
    differs = np.ones((len(rows), rows.shape[1] + 1), bool)
    differs[1:, :-1] = rows[1:] != rows[:-1]
    return differs.argmax(axis=1)


def front_decode(shared: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """The rows of which ``rest`` has what follows the prefix shared with the row before."""
    size = WIDTH - shared
    begin = np.cumsum(size) - WIDTH  # where a row's first byte would be, had it all of them
    rows, number = np.empty((len(shared), WIDTH), np.uint8), np.arange(len(shared))
    for column in range(WIDTH):
        source = np.maximum.accumulate(np.where(shared <= column, number, 0))
        rows[:, column] = rest[begin[source] + column]
    return rows


def merged(suffixes: list[bytes], shares: list[int], starts: list[int]) -> tuple[list[int], list[int]]:
    """The order of all suffixes and the length that each shares with the one before.

    They are given as sorted runs that begin at ``starts``, with the length that each shares with the one before in its run.

    Every loser in the tree keeps the length that it shares with the winner that beat it. Of two
    that share different lengths with the last winner, the one that shares more is smaller; only
    for equal lengths are bytes compared, and only those after the shared ones.
    """
    leaves = 1 << max(len(starts) - 1, 0).bit_length()
    at = [*starts] + [0] * (leaves - len(starts))
    ends = starts[1:] + [len(suffixes)] + [0] * (leaves - len(starts))
    # An ended run shares -1 and so loses to all others.
    known = [0 if a < e else -1 for a, e in zip(at, ends)]
    losers = [0] * leaves

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser of two runs that share equally much with the last winner."""
        start = known[a]
        if start < 0:
            return a, b
        x, y = suffixes[at[a]][start:], suffixes[at[b]][start:]
        if x == y:
            known[b] = start + len(x)
            return a, b
        shared = start + len(x) - ((int.from_bytes(x, "big") ^ int.from_bytes(y, "big")).bit_length() + 7) // 8
        if x < y:
            known[b] = shared
            return a, b
        known[a] = shared
        return b, a

    def best(node: int) -> int:
        if node >= leaves:
            return node - leaves
        a, b = best(2 * node), best(2 * node + 1)
        winner, losers[node] = play(a, b) if known[a] == known[b] else (a, b) if known[a] > known[b] else (b, a)
        return winner

    order, lengths = [], []
    winner = best(1) if leaves > 1 else 0
    while known[winner] >= 0:
        place = at[winner]
        order.append(place)
        lengths.append(known[winner])
        at[winner] = place = place + 1
        known[winner] = shares[place] if place < ends[winner] else -1
        node = (winner + leaves) >> 1
        while node:
            loser = losers[node]
            mine, other = known[winner], known[loser]
            if mine == other:
                winner, losers[node] = play(winner, loser)
            elif mine < other:
                winner, losers[node] = loser, winner
            node >>= 1
    return order, lengths


def repeated_windows(rows: np.ndarray, lengths: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For sorted suffixes: bit i is set if a smaller document has the window that begins i bytes before the anchor."""
    found = np.zeros(len(rows), np.uint64)
    backwards = rows[:, WINDOW:-2]
    by_before = np.argsort(as_strings(backwards), kind="stable")
    shared_before = shared_prefixes(backwards[by_before])
    same_before = np.empty(len(rows), np.int64)
    for before in range(BEFORE + 1):
        after = WINDOW - before
        has = np.flatnonzero((rows[:, -2] >= before) & (rows[:, -1] >= after))
        if not len(has):
            continue
        same_before[by_before] = np.cumsum(shared_before < before)
        windows = np.cumsum(lengths < after)[has] * (len(rows) + 1) + same_before[has]
        order = np.argsort(windows, kind="stable")
        begins = np.flatnonzero(np.diff(windows[order], prepend=-1))
        least = np.repeat(np.minimum.reduceat(docs[has][order], begins), np.diff(begins, append=len(has)))
        again = has[order[least < docs[has][order]]]
        found[again] |= np.uint64(1 << before)
    return found


def _column(table: pa.Table, name: str, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(v, kind) for v in table[name].to_pylist()]


def _found(table: pa.Table, found: list[bytes]) -> pa.Table:
    return pa.table([table["block"], table["bucket"], pa.array(found, pa.binary())], names=["block", "bucket", "found"])


def _common_grams(table: pa.Table) -> pa.Table:
    """For each block's grams in a bucket: a bit that says whether another block has it."""
    grams = _column(table, "grams", np.uint32)
    _, which, blocks = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
    common = np.split(blocks[which] > 1, np.cumsum([len(g) for g in grams])[:-1])
    return _found(table, [np.packbits(c).tobytes() for c in common])


def _merge_bucket(table: pa.Table) -> pa.Table:
    """For each suffix of a bucket's runs: which of its windows smaller documents have."""
    shared, docs = _column(table, "shared", np.uint8), np.concatenate(_column(table, "docs", np.int64))
    shares = np.concatenate(shared).astype(np.int64)
    rows = front_decode(shares, np.concatenate(_column(table, "rest", np.uint8)))
    ends = np.cumsum([len(s) for s in shared])
    order, lengths = merged(as_strings(rows).tolist(), shares.tolist(), [0, *ends[:-1].tolist()])
    found = np.empty(len(rows), np.uint64)
    found[order] = repeated_windows(rows[order], np.array(lengths), docs[order])
    return _found(table, [f.tobytes() for f in np.split(found, ends[:-1])])


def _by_block(parts: DataFrame, merge, name: str) -> DataFrame:
    """Work on all parts of each bucket together and gather what was found for each block."""
    found = written(parts.groupBy("bucket").applyInArrow(merge, FOUND_SCHEMA), name)
    return found.groupBy("block").agg(F.collect_list(F.struct("bucket", "found")).alias(name))


def _slices(buckets: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Each bucket in an ascending array with its first and end place."""
    begins = np.flatnonzero(np.diff(buckets, prepend=-1))
    return zip(buckets[begins].tolist(), begins.tolist(), [*begins[1:].tolist(), len(buckets)])


class _Block:
    """A block of documents with the segments of its windows."""

    def __init__(self, row: dict, buckets: int):
        self.docs, self.offsets = np.frombuffer(row["docs"], np.int64), np.frombuffer(row["offsets"], np.int64)
        self.data = np.frombuffer(pa.decompress(row["text"], int(self.offsets[-1]), "zstd", asbytes=True), np.uint8)
        self.first, self.last, self.anchors, gram = segments(self.data, self.offsets)
        self.owners = self.docs[np.searchsorted(self.offsets, self.first, side="right") - 1]
        self.buckets = ((gram >> np.uint64(40)) % np.uint64(buckets)).astype(np.int64)
        # A gram's bucket and 32 bits of its hash: enough to tell most apart, and the others are only looked into in vain.
        self.grams, self.gram_of = np.unique((self.buckets << 32) | (gram & np.uint64(0xFFFFFFFF)).astype(np.int64), return_inverse=True)

    def keep_common(self, found: list[dict]) -> None:
        """Keep the segments whose gram two documents have."""
        common, places = np.zeros(len(self.grams), bool), {k: (a, b) for k, a, b in _slices(self.grams >> 32)}
        for part in found or []:
            a, b = places[part["bucket"]]
            common[a:b] = np.unpackbits(np.frombuffer(part["found"], np.uint8), count=b - a)
        some = np.empty(len(self.grams), np.int64)
        some[self.gram_of] = self.owners
        common[self.gram_of[some[self.gram_of] != self.owners]] = True
        kept = common[self.gram_of]
        self.first, self.last, self.anchors, self.owners, self.buckets = (x[kept] for x in (self.first, self.last, self.anchors, self.owners, self.buckets))

    def sort(self) -> None:
        """Sort distinct suffixes by bucket, each with its smallest document; ``place`` has each segment's suffix."""
        rows = suffix_rows(self.data, self.first, self.last, self.anchors)
        order = np.argsort(self.owners, kind="stable")
        order = order[np.argsort(as_strings(rows[order]), kind="stable")]
        order = order[np.argsort(self.buckets[order], kind="stable")]
        new = shared_prefixes(rows[order]) < WIDTH
        new[:1] = True
        self.place = np.empty(len(order), np.int64)
        self.place[order] = np.cumsum(new) - 1
        self.rows, self.least, self.run_of = rows[order[new]], self.owners[order[new]], self.buckets[order[new]]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        docs = batch.column(0).fill_null(NAMELESS).to_numpy(zero_copy_only=False)
        for first, end, data, offsets in text_pieces(batch.column(1)):
            yield pa.RecordBatch.from_pydict({"block": [number], "docs": [docs[first:end].tobytes()], "offsets": [offsets.tobytes()], "text": [pa.compress(data.tobytes(), "zstd", asbytes=True)]})
            number += 1


def _each(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for k in range(batch.num_rows):
            yield batch.slice(k, 1).to_pylist()[0]


def _rows(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    names, types = zip(*(c.split() for c in schema.split(", ")))
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(list(zip(*rows)) or [()] * len(names), types)], list(names))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """What is left of each document without passages that documents with smaller ids have.

    Every byte goes that lies in a run of 50 bytes which also starts in a document with a smaller
    doc_id, judged on the texts as they came in. Returns for every row doc_id, n_bytes,
    n_removed, n_spans (runs of removed bytes) and kept_sha256 (of the remaining bytes). A null text
    is an empty one; a null doc_id counts as larger than all others; rows with
    the same doc_id take nothing from each other; an empty table gives no rows. Other columns are ignored.
    """
    blocks = written(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_blocks, BLOCKS_SCHEMA), "blocks")
    buckets = max(blocks.count() // BLOCKS_A_BUCKET, 16)

    def grams(batches):
        for row in _each(batches):
            found = _Block(row, buckets).grams
            yield _rows([(k, row["block"], found[a:b].astype(np.uint32).tobytes()) for k, a, b in _slices(found >> 32)], GRAMS_SCHEMA)

    def runs(batches):
        for row in _each(batches):
            block = _Block(row, buckets)
            block.keep_common(row["grams"])
            block.sort()
            shared = shared_prefixes(block.rows)
            slices = list(_slices(block.run_of))
            shared[[a for _, a, _ in slices]] = 0
            rest = block.rows[np.arange(WIDTH) >= shared[:, None]]
            at = np.concatenate([[0], np.cumsum(WIDTH - shared)])
            yield _rows([(k, row["block"], shared[a:b].astype(np.uint8).tobytes(), rest[at[a] : at[b]].tobytes(), block.least[a:b].tobytes()) for k, a, b in slices], RUNS_SCHEMA)

    def results(batches):
        for row in _each(batches):
            block = _Block(row, buckets)
            block.keep_common(row["grams"])
            block.sort()
            found, places = np.zeros(len(block.rows), np.uint64), {k: (a, b) for k, a, b in _slices(block.run_of)}
            for part in row["windows"] or []:
                a, b = places[part["bucket"]]
                found[a:b] = np.frombuffer(part["found"], np.uint64)
            # A larger document of the block has all windows of its suffix from the smallest one.
            found = np.where(block.least[block.place] < block.owners, np.uint64(2**64 - 1), found[block.place])
            edge = np.zeros(len(block.data) + 1, np.int64)
            for before in range(BEFORE + 1):
                start = block.anchors - before
                start = start[(found >> np.uint64(before) & np.uint64(1) > 0) & (start >= block.first) & (start <= block.last)]
                edge[start] += 1  # each window has one anchor, so no start comes twice
                edge[start + WINDOW] -= 1
            gone, out = np.cumsum(edge[:-1]) > 0, []
            for doc, a, b in zip(block.docs.tolist(), block.offsets[:-1].tolist(), block.offsets[1:].tolist()):
                own = gone[a:b]
                spans = int(own[0]) + int((own[1:] & ~own[:-1]).sum()) if b > a else 0
                out.append((None if doc == NAMELESS else doc, b - a, int(own.sum()), spans, hashlib.sha256(block.data[a:b][~own].tobytes()).hexdigest()))
            yield _rows(out, RESULT_SCHEMA)

    common = blocks.join(_by_block(blocks.mapInArrow(grams, GRAMS_SCHEMA), _common_grams, "grams"), "block", "left")
    windows = _by_block(common.mapInArrow(runs, RUNS_SCHEMA), _merge_bucket, "windows")
    return common.join(windows, "block", "left").mapInArrow(results, RESULT_SCHEMA)
