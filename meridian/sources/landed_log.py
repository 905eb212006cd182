"""Landed records as a stream whose offsets are positions in the records themselves.

A log is a folder of Parquet files. One of its columns, the position, tells the order of
the records: a broker's offset, or the hour in which they arrived. The log may be divided by
a second column, such as the broker's partition; then each part has a position of its own.
The stream's offsets are the next position of every part. Spark keeps them in the query's
checkpoint, so that a restarted query goes on from exactly there, in every part.

Which rows a batch takes is worked out from the files' statistics alone. Each file is read
by a task of its own, and only the row groups in which wanted positions lie. Paths may be
local or of any store that Arrow opens (HDFS, S3, GCS).
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

FORMAT = "landed_log"
WHOLE = "all"


def land_log(records: DataFrame, path: str, position: str, part: str | None = None, files: int | None = None) -> str:
    """Write ``records`` as a log in the order of ``position``, apart by the values of ``part``; more calls add to it.

    The number of files follows from the session's shuffle partitions unless it is given.
    """
    order = [F.col(c) for c in (part, position) if c]
    spread = records.repartitionByRange(files, *order) if files else records.repartitionByRange(*order)
    writer = spread.sortWithinPartitions(*order).write.mode("append")
    (writer.partitionBy(part) if part else writer).parquet(path)
    return path


def log_stream(spark: SparkSession, path: str, schema: StructType, position: str, part: str | None = None,
               step: int | None = None, checkpoint: str | None = None, start: dict[str, int] | None = None,
               end: dict[str, int] | None = None) -> DataFrame:
    """The log at ``path`` as a stream.

    With ``step``, a batch takes that many positions of every part and passes over positions
    that don't exist; this needs the query's ``checkpoint`` folder, from which a restarted
    query learns how far it had come. Otherwise a batch takes all there is. ``start`` names the
    first position wanted of each part (others begin with their first record), ``end`` the
    position before which a part stops for now.
    """
    if step and not checkpoint:
        raise ValueError("a stream that reads step by step needs the folder of its query's checkpoint")
    spark.dataSource.register(LandedLog)
    options = {"path": path, "position": position, "part": part or "", "step": str(step or 0),
               "checkpoint": checkpoint or "", "start": json.dumps(start or {}), "end": json.dumps(end or {})}
    return spark.readStream.format(FORMAT).schema(schema).options(**options).load()


class LandedLog(DataSource):
    @classmethod
    def name(cls) -> str:
        return FORMAT

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _LogReader(dict(self.options), schema)


@dataclass
class _Rows(InputPartition):
    """Rows of some row groups of one file with a position from ``low`` to ``high`` (exclusive)."""

    file: str
    groups: list[int]
    part: str
    low: int
    high: int


def _open(path: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(re.sub("^file:/+", "/", path))


class _LogReader(DataSourceStreamReader):
    def __init__(self, options: dict, schema: StructType):
        self.path, self.position, self.part = options["path"], options["position"], options["part"]
        self.step, self.checkpoint = int(options["step"]), options["checkpoint"]
        self.start, self.end, self.schema = json.loads(options["start"]), json.loads(options["end"]), schema
        self.known: dict[str, tuple[str, list[tuple[int, int]]]] = {}
        self.reached: dict[str, int] | None = None

    def _files(self) -> dict[str, tuple[str, list[tuple[int, int]]]]:
        """Each file's part and the least and greatest position of each of its row groups."""
        fs, root = _open(self.path)
        for info in fs.get_file_info(pafs.FileSelector(root, recursive=True)):
            name = info.path[len(root):].lstrip("/")
            if info.path in self.known or not name.endswith(".parquet") or re.search("(^|/)[_.]", name):
                continue
            with fs.open_input_file(info.path) as f:
                meta = pq.read_metadata(f)
            column = meta.schema.names.index(self.position)
            stats = [meta.row_group(g).column(column).statistics for g in range(meta.num_row_groups)]
            part = unquote(name.split("/")[0].partition("=")[2]) if self.part else WHOLE
            self.known[info.path] = part, [(s.min, s.max) if s is not None and s.has_min_max else (1, 0) for s in stats]
        return self.known

    def _ranges(self) -> dict[str, list[tuple[int, int]]]:
        ranges: dict[str, list[tuple[int, int]]] = {}
        for part, groups in self._files().values():
            last = self.end.get(part, sys.maxsize) - 1
            ranges.setdefault(part, []).extend((low, min(high, last)) for low, high in groups if low <= min(high, last))
        return {part: groups for part, groups in ranges.items() if groups}

    def initialOffset(self) -> dict:
        return {part: max(min(low for low, _ in groups), self.start.get(part, 0)) for part, groups in self._ranges().items()}

    def latestOffset(self) -> dict:
        ranges = self._ranges()
        if not self.step:
            return {part: max(high for _, high in groups) + 1 for part, groups in ranges.items()}
        if self.reached is None:
            self.reached = self._logged() or self.initialOffset()
        for part, groups in ranges.items():
            at = self.reached.get(part, self.start.get(part, 0))
            ahead = [max(low, at) for low, high in groups if high >= at]
            if ahead:
                self.reached[part] = min(min(ahead) + self.step, max(high for _, high in groups) + 1)
        return dict(self.reached)

    def _logged(self) -> dict | None:
        """The end of the last batch that the query's checkpoint names."""
        fs, root = _open(f"{self.checkpoint}/offsets")
        found = fs.get_file_info(pafs.FileSelector(root, allow_not_found=True))
        batches = [int(i.base_name) for i in found if i.base_name.isdigit()]
        if not batches:
            return None
        with fs.open_input_file(f"{root}/{max(batches)}") as f:
            return json.loads(f.read().decode().splitlines()[-1])

    def partitions(self, start: dict, end: dict) -> list[_Rows]:
        rows = []
        for file, (part, groups) in self._files().items():
            low, high = start.get(part, self.start.get(part, 0)), end.get(part, 0)
            wanted = [g for g, (least, most) in enumerate(groups) if least < high and most >= low and least <= most]
            if wanted:
                rows.append(_Rows(file, wanted, part, low, high))
        return rows

    def read(self, partition: _Rows) -> Iterator[pa.RecordBatch]:
        target = to_arrow_schema(self.schema)
        fs, path = _open(partition.file)
        stored = [n for n in target.names if n != self.part]
        with fs.open_input_file(path) as f:
            for batch in pq.ParquetFile(f).iter_batches(row_groups=partition.groups, columns=list({*stored, self.position})):
                at = batch.column(self.position)
                batch = batch.filter(pc.and_(pc.greater_equal(at, partition.low), pc.less(at, partition.high)))
                columns = [pa.array([partition.part] * len(batch)).cast(t.type) if t.name == self.part else batch.column(t.name).cast(t.type) for t in target]
                yield pa.RecordBatch.from_arrays(columns, schema=target)
