"""Stretches of text that repeat themselves: the same few words at least four times in a row.

A run is a stretch of consecutive words in which words ``period`` apart are the same, at
least four periods long. Shifted by its period, a run overlaps itself by three periods or
more. Periods are therefore sought by ranges, each twice as long as the one before, and for
each range an index is made of all word grams as long as the least overlap that it
guarantees. Such a gram is never shorter than the period, which has two consequences: in a
run the next occurrence of a gram is exactly one period on, so that neighbouring occurrences
are all the pairs needed, and the lag between them is the run's smallest period.

A pair of occurrences is a seed, which is extended both ways along its lag. For each lag
the furthest word covered is noted, so that the other seeds of a run are not extended again.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.llm.arrow_text import IS_SPACE, text_pieces, word_spans

PERIODS = 4
LEAST_WORDS = 6
RUNS_SCHEMA = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def _word_numbers(data: np.ndarray, lengths: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """A number for each word, the same for equal words of one document only."""
    letters = np.ascontiguousarray(data[~IS_SPACE[data]])
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(letters)]).dictionary_encode()
    return doc * max(1, len(words.dictionary)) + words.indices.to_numpy()


def _named(values: np.ndarray) -> np.ndarray:
    """Small numbers for equal values; -1 for values that occur once (or are negative)."""
    names = np.full(len(values), -1, np.int64)
    at = np.flatnonzero(values >= 0)
    _, name, count = np.unique(values[at], return_inverse=True, return_counts=True)
    names[at] = np.where(count[name] > 1, name, -1)
    return names


def _joined(left: np.ndarray, right: np.ndarray, shift: int, doc: np.ndarray) -> np.ndarray:
    """Names of the grams made of a gram of ``left`` and the gram of ``right`` that begins ``shift`` words on.

    A gram that occurs once in its document is part of no longer one that occurs twice, so
    only those that repeat are looked at.
    """
    pairs = np.full(len(left), -1, np.int64)
    at = np.flatnonzero(left[: max(0, len(left) - shift)] >= 0)
    at = at[(right[at + shift] >= 0) & (doc[at] == doc[at + shift])]
    pairs[at] = left[at] * len(left) + right[at + shift]
    return _named(pairs)


def _seeds(names: np.ndarray, least: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Neighbouring occurrences of equal grams, ``least`` to ``most`` words apart, as (place, lag) in text order."""
    at = np.flatnonzero(names >= 0)
    at = at[np.argsort(names[at], kind="stable")]
    lag = np.diff(at)
    found = (names[at[1:]] == names[at[:-1]]) & (lag >= least) & (lag <= most)
    place, lag = at[:-1][found], lag[found]
    order = np.argsort(place, kind="stable")
    return place[order], lag[order]


def _matching(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading values of two arrays agree, looked at in growing steps."""
    n, at, step = min(len(a), len(b)), 0, 64
    while at < n:
        differ = a[at : min(at + step, n)] != b[at : min(at + step, n)]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, step * 2
    return n


def word_runs(words: np.ndarray, doc: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) in ``words``, small numbers for equal words of one document (``doc``, ascending)."""
    single = _named(words)
    pair = _joined(single, single, 1, doc)
    gram, size = _joined(_joined(pair, pair, 2, doc), single, 4, doc), LEAST_WORDS - 1
    least, runs = 1, []
    while (gram >= 0).any():
        covered: dict[int, int] = {}
        for place, lag in zip(*map(np.ndarray.tolist, _seeds(gram, least, 2 * least - 1))):
            if place < covered.get(lag, 0):
                continue
            first, end = np.searchsorted(doc, (doc[place], doc[place] + 1)).tolist()
            own = words[first:end]
            a, b = place - first, place - first + lag
            before = _matching(own[:a][::-1], own[:b][::-1])
            after = _matching(own[a:], own[b:])
            covered[lag] = place + after
            length = before + after + lag
            if length >= max(LEAST_WORDS, PERIODS * lag):
                runs.append((place - before, length, lag))
        # The least overlap for the next range of periods: three times the smallest of them.
        least *= 2
        longer = (PERIODS - 1) * least
        gram, size = _joined(gram, gram, longer - size, doc), longer
    return sorted(runs, key=lambda r: (r[0], r[2]))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Find the runs of every text, and the text without their repeats.

    Returns for every row doc_id, runs (start and length in words, smallest period; by start,
    then period) and collapsed, the words joined by one blank without those that any run holds
    after its first period. Words are separated by white space and compared exactly. Null,
    empty and blank texts have no runs and collapse to an empty text. Rows are treated one by
    one, so repeated rows and rows without doc_id are as good as others. Other columns are ignored.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_pieces(batch.column(1)):
                starts, ends, at = word_spans(data, offsets)
                doc = np.repeat(np.arange(end - first), np.diff(at))
                runs, found = word_runs(_word_numbers(data, ends - starts, doc), doc), [[] for _ in range(end - first)]
                gone = np.zeros(len(starts) + 1, np.int64)
                for start, length, period in runs:
                    gone[start + period] += 1
                    gone[start + length] -= 1
                    found[doc[start]].append({"start": start - int(at[doc[start]]), "length": length, "period": period})
                kept, raw, texts = np.cumsum(gone) == 0, data.tobytes(), []
                for k, own in enumerate(found):
                    own_words = raw[offsets[k] : offsets[k + 1]].split()
                    texts.append(b" ".join(compress(own_words, kept[at[k] : at[k + 1]].tolist()) if own else own_words))
                runs_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), pa.array(found, runs_type), pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(find, RUNS_SCHEMA)


def run_report(docs: DataFrame) -> DataFrame:
    """``periodic_runs`` in numbers: how many runs a text has, the one that repeats most often, and digests.

    The run with the greatest length / period comes first, then the one that starts first,
    then the shortest period; a text without runs has nulls there.
    """
    oftener = "y.length * x.period - x.length * y.period"
    first = F.expr(
        f"array_sort(runs, (x, y) -> cast(sign(if({oftener} != 0, {oftener}, if(x.start != y.start, x.start - y.start, x.period - y.period))) as int))"
    )
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    rows = periodic_runs(docs).select("doc_id", F.size("runs").cast("long").alias("n_runs"), F.get(first, F.lit(0)).alias("run"), F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    return rows.select("doc_id", "n_runs", "run.start", "run.length", "run.period", F.expr("1000 * run.length div run.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
