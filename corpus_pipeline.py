"""From raw documents to packed training sequences, in five stages.

Each stage works on the documents that the one before it kept, and its result is written
and read again. Stages that filter keep all columns of their documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.decontamination import contaminated
from meridian.llm.exact_dedup import exact_duplicates
from meridian.llm.line_quality import fit_quality, score_quality
from meridian.llm.near_dedup import near_duplicates
from meridian.llm.packing import pack_texts
from meridian.llm.queries import tokenizer_file
from meridian.llm.storage import documents, written


def _without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """``docs`` without the ids in ``gone``. Rows without id can't be named there and stay."""
    ids = written(gone.where("doc_id is not null").select("doc_id").distinct(), "dropped")
    return docs.join(ids, "doc_id", "left_anti").select(docs.columns)


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the line classifier, fitted on the table of labels, scores 0.5 or more."""
    score = "score"
    while score in docs.columns:
        score += "_"
    field = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_quality(docs, field, score).where(F.col(score) >= 0.5).drop(score)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that is equal apart from white space.

    A row that repeats another with its id and text goes as well.
    """
    found = written(exact_duplicates(docs), "duplicates")
    by_id = found.groupBy("doc_id").agg(F.max("kept").alias("kept"), F.count("*").alias("rows"))
    once = _without(docs, by_id.where("not kept"))
    repeated = by_id.where("rows > 1 and kept").select("doc_id")
    if repeated.isEmpty():
        return once
    again = once.join(repeated, once["doc_id"].eqNullSafe(repeated["doc_id"]), "left_semi").dropDuplicates(["doc_id", "text"])
    return once.join(repeated, once["doc_id"].eqNullSafe(repeated["doc_id"]), "left_anti").unionByName(again)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return _without(docs, near_duplicates(docs).where("not kept"))


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return _without(docs, contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet")))


# Words that the tokenizer's workers remember. They serve the other stages too, so this is a fifth of what packing alone takes.
PACKING_WORDS = 300_000


def packed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens in sequences of 4,096."""
    return pack_texts(docs, tokenizer_file("word_bpe_49k.json"), max_words=PACKING_WORDS)


STAGES = [
    ("quality", good_documents),
    ("exact_dedup", distinct_documents),
    ("near_dedup", dissimilar_documents),
    ("decontamination", uncontaminated_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder`` and return the packed sequences."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name)
    return docs
