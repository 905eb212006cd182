"""Exact duplicates by most-significant-byte-first radix partitioning.

Documents are split into groups by the first bytes of their normalised text; each group
of more than one document is split again by the next bytes, and so on, until a group is
a single document or all its documents have ended. Documents that end together in a
group are equal: no digest decides. Each step looks at eight times as many bytes as the
one before, so the steps grow with the logarithm of the longest shared text, and only
documents that still share everything with another one are carried on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.llm.arrow_text import text_pieces
from meridian.llm.storage import written

FIRST_BYTES = 48
GROWTH = 8
WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
TEXTS_SCHEMA = "doc_id long, n_chars long, text_sha256 string, head binary, rest binary"


def _normalised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pc.fill_null(batch.column(1), "")
        for first, end, data, offsets in text_pieces(texts):
            raw, digests, heads, rests = data.tobytes(), [], [], []
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                text = raw[a:b].translate(None, WHITE_SPACE)
                digests.append(hashlib.sha256(text).hexdigest())
                heads.append(text[:FIRST_BYTES])
                rests.append(text[FIRST_BYTES:])
            n = end - first
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, n), pc.utf8_length(texts.slice(first, n)).cast(pa.int64()), pa.array(digests, pa.string()), pa.array(heads, pa.binary()), pa.array(rests, pa.binary())],
                ["doc_id", "n_chars", "text_sha256", "head", "rest"],
            )


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are equal apart from white space.

    Returns for every row of ``docs`` its doc_id, keep_id, group_size, kept and the
    normalised text's SHA-256. The row with the most characters stays, then the one with
    the smallest doc_id (null last), then one of several equal rows. A null text is an
    empty one, and all empty texts are equal. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_normalised, TEXTS_SCHEMA)
    rows = written(texts.withColumn("row", F.monotonically_increasing_id()).withColumn("parent", F.lit(0).cast("long")), "radix")
    size, results = FIRST_BYTES, []
    while True:
        keys = ["parent", "head", "ended"]
        rows = rows.withColumn("ended", F.length("rest") == 0)
        # The row that stays comes first by this order; aggregated before the shuffle, however large a group is.
        best = F.min(F.struct((-F.col("n_chars")).alias("less"), F.col("doc_id").isNull().alias("nameless"), "doc_id", "row"))
        groups = rows.groupBy(keys).agg(F.count("*").alias("group_size"), F.min("row").alias("group"), best.alias("best")).where("group_size > 1")
        joined = rows.join(groups.hint("shuffle_hash"), keys, "left")
        size *= GROWTH
        step = written(
            joined.select(
                "doc_id", "n_chars", "text_sha256", "row",
                F.coalesce("group_size", F.lit(1)).alias("group_size"),
                F.when(F.col("group").isNull(), F.col("doc_id")).otherwise(F.col("best.doc_id")).alias("keep_id"),
                F.coalesce(F.col("best.row") == F.col("row"), F.lit(True)).alias("kept"),
                (F.col("group").isNotNull() & ~F.col("ended")).alias("open"),
                F.col("group").alias("parent"),
                F.when(F.col("group").isNotNull(), F.substring("rest", 1, size)).alias("head"),
                F.when(F.col("group").isNotNull(), F.expr(f"substring(rest, {size + 1})")).alias("rest"),
            ),
            "radix",
        )
        results.append(step.where("not open").select("doc_id", "keep_id", "group_size", "kept", "text_sha256"))
        rows = step.where("open").select("doc_id", "n_chars", "text_sha256", "head", "rest", "row", "parent")
        if rows.isEmpty():
            break
    out = results[0]
    for more in results[1:]:
        out = out.unionAll(more)
    return out
