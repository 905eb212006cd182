"""Token files: the ids of many documents in one array, with Elias-Fano encoded borders.

A file holds, in this order: the ids as little-endian integers of 2 or 4 bytes; the
borders between documents and the documents' ids, each as an Elias-Fano sequence; a
footer with the sections' sizes. An Elias-Fano sequence keeps ascending numbers in about
two bits each more than their spacing needs: the low bits as they are, the high bits as
a bitmap in which number i sets bit (high + i). ``select`` finds the i-th set bit by
a count for every 4,096 bits.

Documents are spread over files by ranges of doc_id, so that the files in their order
hold all documents in ascending order.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meridian.llm.arrow_text import text_pieces
from meridian.llm.storage import new_folder, written
from meridian.llm.word_tokens import word_tokens

END_ID = 2
FOOTER = "<4sHHQQQqQ"  # mark, version, bytes an id, ids, bytes of borders, documents without id, least id, bytes of ids' section
MARK = b"EFTK"
BLOCK_BYTES = 512
READ_IDS = 1 << 20
FILES_SCHEMA = "shard long, path string, n_docs long, n_tokens long"
DOCS_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"
_ONES = np.array([bin(i).count("1") for i in range(256)], np.uint8)


class EliasFano:
    """Ascending unsigned numbers in near-minimal space."""

    HEAD = "<QBQ"

    def __init__(self, data: bytes):
        self.n, self.low_bits, high = struct.unpack_from(self.HEAD, data)
        self.high = np.frombuffer(data, np.uint8, high, struct.calcsize(self.HEAD))
        self.low = np.frombuffer(data, np.uint8, offset=struct.calcsize(self.HEAD) + high)
        blocks = np.add.reduceat(_ONES[self.high], np.arange(0, len(self.high), BLOCK_BYTES), dtype=np.int64) if self.n else np.zeros(0, np.int64)
        self.before = np.concatenate([[0], np.cumsum(blocks)])  # set bits before each block

    @classmethod
    def encode(cls, values: np.ndarray) -> bytes:
        values = np.asarray(values, np.uint64)
        n = len(values)
        low_bits = max(0, (int(values[-1]) // n).bit_length() - 1) if n else 0
        bits = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        high = np.zeros((int(bits[-1]) // 8 + 1) if n else 0, np.uint8)
        np.bitwise_or.at(high, bits >> 3, (1 << (bits & 7)).astype(np.uint8))
        low = (values[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
        return struct.pack(cls.HEAD, n, low_bits, len(high)) + high.tobytes() + np.packbits(low.astype(np.uint8).ravel(), bitorder="little").tobytes()

    def select(self, i: int) -> int:
        """Number i, from 0."""
        block = int(np.searchsorted(self.before, i, side="right")) - 1
        return int(self._values(i, i + 1, block)[0])

    def slice(self, first: int, end: int) -> np.ndarray:
        """Numbers first ... end - 1."""
        if first >= end:
            return np.zeros(0, np.uint64)
        return self._values(first, end, int(np.searchsorted(self.before, first, side="right")) - 1)

    def _values(self, first: int, end: int, block: int) -> np.ndarray:
        last = int(np.searchsorted(self.before, end, side="left"))
        bits = np.flatnonzero(np.unpackbits(self.high[block * BLOCK_BYTES : last * BLOCK_BYTES], bitorder="little")) + block * BLOCK_BYTES * 8
        high = bits[first - self.before[block] : end - self.before[block]] - np.arange(first, end)
        from_bit, to_bit = first * self.low_bits, end * self.low_bits
        low = np.unpackbits(self.low[from_bit // 8 : (to_bit + 7) // 8], bitorder="little")[from_bit % 8 :][: to_bit - from_bit]
        low = low.reshape(end - first, self.low_bits).astype(np.uint64) @ (np.uint64(1) << np.arange(self.low_bits, dtype=np.uint64))
        return (high.astype(np.uint64) << np.uint64(self.low_bits)) | low.astype(np.uint64)


class TokenFileWriter:
    """Appends documents in ascending order of their ids (None first)."""

    def __init__(self, out, id_bytes: int):
        self.out, self.id_bytes = out, id_bytes
        self.ends, self.keys, self.total, self.nameless = [], [], 0, 0

    def add(self, key: int | None, ids: np.ndarray) -> None:
        self.out.write(ids.astype(f"<u{self.id_bytes}").tobytes())
        self.total += len(ids)
        self.ends.append(self.total)
        if key is None:
            self.nameless += 1
        else:
            self.keys.append(key)

    def close(self) -> None:
        least = self.keys[0] if self.keys else 0
        borders = EliasFano.encode(np.array(self.ends, np.uint64))
        keys = EliasFano.encode(np.array(self.keys, np.int64).view(np.uint64) - np.array([least], np.int64).view(np.uint64))
        self.out.write(borders + keys + struct.pack(FOOTER, MARK, 1, self.id_bytes, self.total, len(borders), self.nameless, least, len(keys)))
        self.out.close()


class TokenFile:
    """Reads a token file; offsets come from the borders' ``select``."""

    def __init__(self, source):
        self.source, size = source, source.size()
        source.seek(size - struct.calcsize(FOOTER))
        mark, _, self.id_bytes, self.n_tokens, borders, self.nameless, self.least, keys = struct.unpack(FOOTER, source.read())
        if mark != MARK:
            raise ValueError("not a token file")
        source.seek(self.n_tokens * self.id_bytes)
        self.borders, self.keys = EliasFano(source.read(borders)), EliasFano(source.read(keys))

    def __len__(self) -> int:
        return self.borders.n

    def bounds(self, i: int) -> tuple[int, int]:
        return self.borders.select(i - 1) if i else 0, self.borders.select(i)

    def ids(self, start: int, end: int) -> np.ndarray:
        self.source.seek(start * self.id_bytes)
        return np.frombuffer(self.source.read((end - start) * self.id_bytes), f"<u{self.id_bytes}")

    def documents(self, step: int = 4096) -> Iterator[tuple[int | None, int, int]]:
        """Each document's id, start and end."""
        start = 0
        for first in range(0, len(self), step):
            end = min(len(self), first + step)
            named = self.keys.slice(max(0, first - self.nameless), max(0, end - self.nameless))
            names = [None] * (end - first - len(named)) + (named.view(np.int64) + self.least).tolist()
            for name, border in zip(names, self.borders.slice(first, end).tolist()):
                yield name, start, border
                start = border


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and its own path of a URI or a plain local path."""
    return fs.FileSystem.from_uri(path if ":/" in path else f"file://{path}")


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = END_ID) -> DataFrame:
    """Write the ids of every text, closed by ``end_id``; returns a table of the files.

    ``folder`` must be reachable from all executors. A task that is run again writes a
    file of its own, and the table names only files of tasks that succeeded.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, shard = word_tokens(tokenizer), None, TaskContext.get().partitionId()
        for batch in batches:
            keys = batch.column(0).to_pylist()
            for first, end, _, _ in text_pieces(batch.column(1)):
                if writer is None:
                    path = f"{folder}/{shard:06d}-{uuid.uuid4().hex[:12]}.tokens"
                    system, own = _open(path)
                    system.create_dir(own.rpartition("/")[0], recursive=True)
                    writer = TokenFileWriter(system.open_output_stream(own), 2 if encoder.vocabulary_size <= 1 << 16 else 4)
                texts = [t or "" for t in batch.column(1).slice(first, end - first).to_pylist()]
                for key, ids in zip(keys[first:end], encoder.encode(texts)):
                    writer.add(key, np.append(ids, np.uint32(end_id)))
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_pydict({"shard": [shard], "path": [path], "n_docs": [len(writer.ends)], "n_tokens": [writer.total]})

    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return written(ordered.mapInArrow(write, FILES_SCHEMA), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """One row for each document of the files: its id, the ids before it in all files, its ids' number and checksum."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, base in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                system, own = _open(path)
                with system.open_input_file(own) as source:
                    file, rows, have, ids = TokenFile(source), [], 0, np.zeros(0, np.uint16)
                    for name, start, end in file.documents():
                        if end > have + len(ids):
                            have, ids = start, file.ids(start, min(file.n_tokens, max(end, start + READ_IDS)))
                        own_ids = ids[start - have : end - have]
                        rows.append((name, base + start, end - start, zlib.crc32(own_ids.astype("<u4").tobytes())))
                        if len(rows) == 10_000:
                            yield _rows(rows)
                            rows = []
                    if rows:
                        yield _rows(rows)

    # One row for each file, so that this window is small; its tasks read a file each.
    before = F.sum("n_tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("n_tokens")
    listed = files.select("path", before.alias("base"))
    return listed.repartition("path").mapInArrow(read, DOCS_SCHEMA)


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["doc_id", "start", "n_tokens", "ids_crc32"])


def token_file_round_trip(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Write the token files of ``docs`` and return what they hold for each document.

    A null or empty text is the end id alone; documents with a null id come first; repeated
    rows are kept each; an empty table gives no rows. Other columns are ignored.
    """
    return read_token_files(write_token_files(docs, tokenizer, new_folder(docs.sparkSession, "tokens")))
