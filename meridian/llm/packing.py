"""Packing of training examples into sequences of a fixed length.

An example asks for tokens, for one segment and for loss-bearing tokens, and a
sequence has a limit on each. Sequences are filled one after another: of the waiting
examples that fit, the one whose demand has the largest dot product with the free
capacity goes in, so that examples are chosen by what the sequence has left of each
kind. When none fits, an example is cut to fill the rest. What is left over at the end
of a task is cut into sequences of a power of two, which need no padding.

Tasks pack their own rows; nothing is shuffled, and a task keeps no more than the
waiting examples.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from meridian.llm.arrow_text import text_pieces
from meridian.llm.word_tokens import MAX_WORDS, word_tokens

END_ID = 2
WAITING = 256
SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, loss_tokens long"


@dataclass
class Limits:
    """What one sequence holds at most."""

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096


@dataclass
class Example:
    """Ids of one example that are not placed yet, from ``start`` on; ``loss`` marks those that bear loss."""

    key: int | None
    ids: np.ndarray
    loss: np.ndarray | None = None
    start: int = 0

    def __post_init__(self):
        # Loss-bearing ids before each position; None: every id bears loss.
        self.losses = None if self.loss is None else np.concatenate([[0], np.cumsum(self.loss)])

    def left(self) -> int:
        return len(self.ids) - self.start

    def loss_in(self, length: int) -> int:
        return length if self.losses is None else int(self.losses[self.start + length] - self.losses[self.start])

    def most(self, tokens: int, loss_tokens: int) -> int:
        """The longest next piece within both amounts."""
        if self.losses is None:
            return min(self.left(), tokens, loss_tokens)
        reach = int(np.searchsorted(self.losses, self.losses[self.start] + loss_tokens, side="right")) - 1
        return min(self.left(), tokens, reach - self.start)


@dataclass
class Packer:
    """Packs a stream of examples; ``rows`` gives the pieces of finished sequences."""

    limits: Limits
    first_sequence: int = 0
    waiting: list[Example] = field(default_factory=list)

    def __post_init__(self):
        self.sequence, self.done = self.first_sequence, []
        self.capacity = np.array([self.limits.tokens, self.limits.segments, self.limits.loss_tokens], float)

    def add(self, example: Example) -> None:
        self.waiting.append(example)
        if len(self.waiting) >= WAITING:
            self._fill()

    def finish(self) -> None:
        while self.waiting:
            self._fill()

    def rows(self) -> list[tuple]:
        done, self.done = self.done, []
        return done

    def _fill(self) -> None:
        """Fill one sequence."""
        pieces, free = [], self.capacity.copy()
        demand = np.array([(e.left(), 1, e.loss_in(e.left())) for e in self.waiting], float)
        open_ = np.ones(len(self.waiting), bool)
        while free[0] > 0 and free[1] > 0 and open_.any():
            fits = open_ & (demand <= free).all(axis=1)
            score = (demand / self.capacity) @ (free / self.capacity)
            k = int(np.argmax(np.where(fits, score, -1.0)))
            length = self.waiting[k].left()
            if not fits[k]:
                # Nothing fits whole: cut the example that fills most of the rest.
                room = [e.most(int(free[0]), int(free[2])) if o else 0 for e, o in zip(self.waiting, open_)]
                k = int(np.argmax(room))
                length = room[k]
                if not length:
                    break
            example = self.waiting[k]
            loss = example.loss_in(length)
            pieces.append((example, example.start, length, loss))
            example.start += length
            free -= (length, 1, loss)
            open_[k] = False
        self.waiting = [e for e in self.waiting if e.left()]
        self._close(pieces)

    def _close(self, pieces: list[tuple]) -> None:
        """Number the pieces of one sequence; a short one becomes several, each as long as a power of two."""
        total = sum(length for _, _, length, _ in pieces)
        offset, size = 0, total if total == self.limits.tokens else 1 << (total.bit_length() - 1)
        for example, start, length, _ in pieces:
            while length:
                part = min(length, size - offset)
                ids = example.ids[start : start + part]
                loss = part if example.loss is None else int(example.loss[start : start + part].sum())
                self.done.append((example.key, start, part, zlib.crc32(ids.astype("<u4").tobytes()), len(example.ids), self.sequence, offset, loss))
                start, length, offset, total = start + part, length - part, offset + part, total - part
                if offset == size:
                    self.sequence, offset, size = self.sequence + 1, 0, 1 << max(total.bit_length() - 1, 0)


def pack_texts(docs: DataFrame, tokenizer: str, limits: Limits | None = None, end_id: int = END_ID, max_words: int = MAX_WORDS) -> DataFrame:
    """Pack the ids of every ``text``, closed by ``end_id``, into sequences.

    Returns one row for each piece of a document. A null or empty text is the end id
    alone, a null doc_id stays null, rows that repeat a document are packed each, and an
    empty table gives no rows. Other columns are ignored. All ids of a text bear loss.
    Each Python worker remembers the ids of up to ``max_words`` words, about 200 bytes each.
    """
    limits = limits or Limits()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokens(tokenizer, max_words)
        packer = Packer(limits, TaskContext.get().partitionId() << 40)
        for batch in batches:
            keys = batch.column(0).to_pylist()
            for first, end, _, _ in text_pieces(batch.column(1)):
                texts = [t or "" for t in batch.column(1).slice(first, end - first).to_pylist()]
                for key, ids in zip(keys[first:end], encoder.encode(texts)):
                    packer.add(Example(key, np.append(ids, np.uint32(end_id))))
                yield _batch(packer.rows())
        packer.finish()
        yield _batch(packer.rows())

    return docs.select(docs["doc_id"].cast("long"), docs["text"].cast("string")).mapInArrow(pack, SCHEMA)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [c.split()[0] for c in SCHEMA.split(", ")]
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)
