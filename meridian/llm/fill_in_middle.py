"""Fill-in-the-middle examples: texts cut at two places and put together in another order.

Texts are cut between units: a word with the white space before it, or white space that
ends the text. A text is counted once in blocks of fixed size, and a Fenwick tree over the
blocks holds how many units end and how many code points begin in them. To find the end of
the k-th unit the tree is descended by halving steps to the block that holds it, and only
that block is searched, so that a cut costs little however long the text is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.llm.arrow_text import IS_SPACE, text_pieces

BLOCK_BYTES = 2048
MARKS = PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
ARRANGED_SCHEMA = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


class CutIndex:
    """Where the units of one text end, from flags for each byte: ends a unit, begins a code point."""

    def __init__(self, unit_ends: np.ndarray, char_starts: np.ndarray, block_bytes: int = BLOCK_BYTES):
        self.unit_ends, self.char_starts, self.block_bytes = unit_ends, char_starts, block_bytes
        blocks = np.arange(0, len(unit_ends), block_bytes)
        self.units, self.chars = [0], [0]
        if len(blocks):
            self.units += np.add.reduceat(unit_ends, blocks, dtype=np.int64).tolist()
            self.chars += np.add.reduceat(char_starts, blocks, dtype=np.int64).tolist()
        self.n_units = sum(self.units)
        for i in range(1, len(self.units)):
            above = i + (i & -i)
            if above < len(self.units):
                self.units[above] += self.units[i]
                self.chars[above] += self.chars[i]

    def end_of_unit(self, k: int) -> tuple[int, int]:
        """Bytes and code points of the text up to the end of its k-th unit (none for k = 0)."""
        if k == 0:
            return 0, 0
        block, chars, step = 0, 0, 1 << (len(self.units) - 1).bit_length()
        while step:
            if block + step < len(self.units) and self.units[block + step] < k:
                block += step
                k -= self.units[block]
                chars += self.chars[block]
            step >>= 1
        at = block * self.block_bytes
        end = at + int(np.flatnonzero(self.unit_ends[at : at + self.block_bytes])[k - 1]) + 1
        return end, chars + int(np.count_nonzero(self.char_starts[at:end]))


def _draws(seed: int, doc_id: int | None) -> list[int]:
    """Four numbers that depend on the seed and the document's id alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]


def _arranged(text: bytes, cuts: CutIndex, draws: list[int], percent: int, suffix_first_percent: int) -> tuple:
    n = cuts.n_units
    if not text or draws[2] % 100 >= percent or any(m in text for m in MARKS):
        return n, "plain", None, None, text
    first, second = sorted((draws[0] % (n + 1), draws[1] % (n + 1)))
    (a, a_chars), (b, b_chars) = cuts.end_of_unit(first), cuts.end_of_unit(second)
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if draws[3] % 100 < suffix_first_percent:
        form, output = "spm", b"".join((SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle))
    else:
        form, output = "psm", b"".join((PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle))
    return n, form, a_chars, b_chars - a_chars, output


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first_percent: int = 80) -> DataFrame:
    """Rearrange ``percent`` of the texts so that a model learns to fill in their middle.

    Returns for every row doc_id, n (units of the text), form, prefix_chars, middle_chars
    and output. The form is psm (prefix, suffix, middle), spm (suffix, prefix, middle; this
    share of the rearranged texts is ``suffix_first_percent``) or plain (the text as it was).
    Each part follows its mark: <P>, <S> or <M>. Empty and null texts, and texts that hold a
    mark themselves, stay plain; a null becomes an empty text. The choice depends on the seed
    and the doc_id, so that repeated rows are treated alike and a run can be repeated; rows
    without doc_id all share one choice. Other columns are ignored.
    """

    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_pieces(batch.column(1)):
                ids = batch.column(0).slice(first, end - first)
                space = IS_SPACE[data]
                unit_ends = ~space
                unit_ends[:-1] &= space[1:]
                unit_ends[offsets[1:][offsets[1:] > offsets[:-1]] - 1] = True
                char_starts = (data & 0xC0) != 0x80
                rows = [
                    _arranged(data[a:b].tobytes(), CutIndex(unit_ends[a:b], char_starts[a:b]), _draws(seed, doc_id), percent, suffix_first_percent)
                    for doc_id, a, b in zip(ids.to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist())
                ]
                n, form, prefix_chars, middle_chars, output = zip(*rows)
                columns = [ids, pa.array(n, pa.int64()), pa.array(form), pa.array(prefix_chars, pa.int64()), pa.array(middle_chars, pa.int64())]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(output, pa.binary()).cast(pa.string())], ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(arrange, ARRANGED_SCHEMA)


def restored(output, form):
    """The original text as a column, from the columns of an arranged text and its form."""
    parts = F.split(output, "<[PSM]>")
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )


def fill_in_middle_digests(docs: DataFrame) -> DataFrame:
    """``fill_in_middle`` with the SHA-256 of each output, and of the text restored from it, in their place."""
    rows = fill_in_middle(docs)
    original = restored(F.col("output"), F.col("form"))
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(original, 256).alias("restored_sha256"))
