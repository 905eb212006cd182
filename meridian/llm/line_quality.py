"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. What speaks for either is the make-up of the line and of the
lines before and after it (letters in capitals, symbols, repeated words and the like);
two more weights say how readily good and bad lines follow one another. The field is
fitted on documents labelled as a whole, whose lines all take the document's label.
Forward and backward messages give each line's probability of being good, and a document's
quality is their mean weighted by line length, brought to a probability by a logistic curve.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from meridian.llm.arrow_text import LOWER, span_hashes, text_pieces, word_spans

# The fit reads at most this many labelled documents of each label, and all their lines.
TRAIN_DOCS = 1500
STEPS = 150

_CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#$%&*|~^@+=<>{}[]\\_`/", b"!?", b".,;:", b" \t")
FEATURES = len(_CLASSES) + 4


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines, their lengths in bytes, and where each text's lines begin (one more entry closes).

    An empty text has one empty line.
    """
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    # A text's end closes its last line; a line break closes the others.
    ends = np.sort(np.concatenate([offsets[1:], breaks]), kind="stable")
    at = np.concatenate([np.arange(len(offsets) - 1) + np.searchsorted(breaks, offsets[:-1]), [len(starts)]])
    length = ends - starts
    size = np.maximum(length, 1).astype(np.float32)

    def share(marks: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(data) + 1, np.int32)
        np.cumsum(marks, out=sums[1:])
        return (sums[ends] - sums[starts]) / size

    columns = []
    for members in _CLASSES:
        table = np.zeros(256, np.uint8)
        table[list(members)] = 1
        columns.append(share(table[data]))
    columns.append(share((data >= 0xC0).view(np.uint8)))
    word_starts, word_ends, _ = word_spans(data, offsets)
    words = span_hashes(LOWER[data], word_starts, word_ends)
    again = np.zeros(len(words), bool)
    for lag in range(1, 5):
        again[lag:] |= words[lag:] == words[:-lag]
    first, last = np.searchsorted(word_starts, starts), np.searchsorted(word_starts, ends)
    repeats = np.concatenate([[0], np.cumsum(again)])
    count = np.maximum(last - first, 1)
    columns += [(repeats[last] - repeats[first]) / count, np.minimum(length / count / 10, 5), np.log1p(length) / 5]
    return np.stack(columns, axis=1).astype(np.float32), length, at


def with_neighbours(features: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Each line's features beside those of the line before and after it (zero at a text's ends), and a constant."""
    before, after = np.zeros_like(features), np.zeros_like(features)
    before[1:], after[:-1] = features[:-1], features[1:]
    before[at[:-1]], after[at[1:] - 1] = 0, 0
    return np.concatenate([features, before, after, np.ones((len(features), 1), np.float32)], axis=1)


def marginals(scores: np.ndarray, at: np.ndarray, same: float) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability of being good, and of having the label of the line before it (0 for first lines).

    ``scores`` is what speaks for good, ``same`` what speaks for two successive lines being alike.
    """
    counts = np.diff(at)
    order = np.argsort(-counts, kind="stable")
    first, counts = at[:-1][order], counts[order]
    steps = int(counts[0]) if len(counts) else 0
    alive = np.searchsorted(-counts, -np.arange(steps), side="left")  # texts with more lines than each step
    move = np.exp([[same, 0.0], [0.0, same]])
    own = np.stack([np.ones(len(scores)), np.exp(np.clip(scores, -30, 30))], axis=1)
    forward, backward = np.empty_like(own), np.ones_like(own)
    for t in range(steps):
        rows = first[: alive[t]] + t
        message = own[rows] if t == 0 else forward[rows - 1] @ move * own[rows]
        forward[rows] = message / message.sum(axis=1)[:, None]
    for t in range(steps - 2, -1, -1):
        rows = first[: alive[t + 1]] + t
        message = (backward[rows + 1] * own[rows + 1]) @ move
        backward[rows] = message / message.sum(axis=1)[:, None]
    both = forward * backward
    alike = np.zeros(len(scores))
    rows = np.setdiff1d(np.arange(len(scores)), at[:-1])
    pair = forward[rows - 1][:, :, None] * move * (own[rows] * backward[rows])[:, None, :]
    alike[rows] = (pair[:, 0, 0] + pair[:, 1, 1]) / pair.sum(axis=(1, 2))
    return both[:, 1] / both.sum(axis=1), alike


@dataclass
class LineField:
    """A fitted field and the curve that makes a document's mean a probability."""

    weights: np.ndarray
    same: float
    slope: float = 0.0
    shift: float = 0.0

    def means(self, features: np.ndarray, length: np.ndarray, at: np.ndarray) -> np.ndarray:
        probability, _ = marginals(with_neighbours(features, at) @ self.weights, at, self.same)
        weight = np.maximum(length, 1)
        return np.add.reduceat(probability * weight, at[:-1]) / np.add.reduceat(weight, at[:-1])

    def score(self, features: np.ndarray, length: np.ndarray, at: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * self.means(features, length, at) + self.shift)))


def fit(features: np.ndarray, length: np.ndarray, at: np.ndarray, labels: np.ndarray, steps: int = STEPS) -> LineField:
    """Maximise the penalised likelihood of the labelled texts by gradient steps of adaptive size."""
    if not len(labels) or labels.min() == labels.max():
        return LineField(np.zeros(3 * FEATURES + 1), 0.0)
    x = with_neighbours(features, at).astype(float)
    spread = x.std(axis=0)
    scale = 1 / np.where(spread > 1e-6, spread, 1)
    x *= scale
    label = np.repeat(labels, np.diff(at)).astype(float)
    pairs = len(x) - len(labels)  # all of them alike, as a text's lines share its label
    w, same = np.zeros(x.shape[1]), 0.0
    mean, square = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    for step in range(1, steps + 1):
        p, alike = marginals(x @ w, at, same)
        gradient = np.append(x.T @ (label - p) / len(labels) - 0.02 * w, (pairs - alike.sum()) / len(labels) - 0.5 * same)
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        move = 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        w, same = w + move[:-1], same + move[-1]
    field = LineField(w * scale, same)
    m = np.stack([field.means(features, length, at), np.ones(len(labels))], axis=1)
    curve = np.zeros(2)
    for _ in range(25):
        p = 1 / (1 + np.exp(-m @ curve))
        hessian = (m * (p * (1 - p))[:, None]).T @ m + 0.1 * np.eye(2)
        curve += np.linalg.solve(hessian, m.T @ (labels - p) - 0.1 * curve)
    field.slope, field.shift = float(curve[0]), float(curve[1])
    return field


def held_out(doc_id: Column) -> Column:
    """The third of all documents that is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, train_docs: int = TRAIN_DOCS) -> LineField:
    """Fit on at most ``train_docs`` documents of each label, chosen by a hash of their ids."""
    known = labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id"))).groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min("quality").alias("quality"))
    chosen = [known.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(train_docs) for q in (0, 1)]
    sample = F.broadcast(chosen[0].unionAll(chosen[1]))  # at most 2 * train_docs rows

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_pieces(batch.column(1)):
                features, length, at = line_features(data, offsets)
                rows = [(features[a:b], length[a:b]) for a, b in zip(at[:-1], at[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), pa.array([f.tobytes() for f, _ in rows], pa.binary()), pa.array([n.astype(np.int64).tobytes() for _, n in rows], pa.binary())],
                    ["quality", "features", "lengths"],
                )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).join(sample, "doc_id")
    rows = texts.select(F.col("quality").cast("long"), "text").mapInArrow(lines, "quality long, features binary, lengths binary").collect()
    rows.sort(key=lambda r: (r["quality"], bytes(r["features"])))
    features = np.frombuffer(b"".join(r["features"] for r in rows), np.float32).reshape(-1, FEATURES)
    counts = [len(r["lengths"]) // 8 for r in rows]
    return fit(features, np.frombuffer(b"".join(r["lengths"] for r in rows), np.int64), np.concatenate([[0], np.cumsum(counts)]).astype(np.int64), np.array([r["quality"] for r in rows]))


def score_quality(docs: DataFrame, field: LineField, column: str = "score") -> DataFrame:
    """``docs`` with the probability that each text is good; a null text is scored as an empty one."""
    names = docs.columns
    schema = StructType([*docs.schema.fields, StructField(column, DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column(names.index("text"))
            for first, end, data, offsets in text_pieces(text):
                part = batch.slice(first, end - first)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(field.score(*line_features(data, offsets)).astype(float))], [*names, column])

    return docs.mapInArrow(score, schema)


def document_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every row of ``docs``: doc_id, held_out, score and predicted (1 from a score of 0.5).

    Labels other than 0 and 1 are ignored, and of several labels of a document the worse
    counts. Without labels of both kinds every score is 0.5. A null doc_id is scored like any
    other and is never held out; repeated rows are scored each; other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    scored = score_quality(texts, fit_quality(docs, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
