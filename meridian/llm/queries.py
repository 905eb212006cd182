"""Jobs over a folder of tables: each applies one operator of this package to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from meridian.llm.decontamination import contaminated
from meridian.llm.exact_dedup import exact_duplicates
from meridian.llm.fill_in_middle import fill_in_middle_digests
from meridian.llm.licenses import licensed
from meridian.llm.line_dedup import repeated_lines
from meridian.llm.line_quality import document_quality
from meridian.llm.near_dedup import near_duplicates
from meridian.llm.packing import pack_texts
from meridian.llm.secrets import secrets
from meridian.llm.simhash import near_duplicates_by_fingerprint
from meridian.llm.storage import documents
from meridian.llm.suffix_dedup import repeated_passages
from meridian.llm.token_files import token_file_round_trip


def tokenizer_file(name: str) -> str:
    """The path of a tokenizer in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that are equal apart from white space, with the one to keep."""
    return exact_duplicates(documents(spark, folder))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The documents' tokens packed into training sequences of 4,096."""
    return pack_texts(documents(spark, folder), tokenizer_file("word_bpe_49k.json"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents as token files, and where each document lies in them."""
    return token_file_round_trip(documents(spark, folder), tokenizer_file("byte_bpe_50k.json"))


def near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share at least 80 % of their runs of four words, and the one to keep of each group."""
    return near_duplicates(documents(spark, folder), words=4)


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality, learned from the table of labels."""
    return document_quality(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that documents declare, and where."""
    return licensed(documents(spark, folder))


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold items of the benchmark."""
    return contaminated(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in documents; a source is an owner and a document a repository of its own."""
    return secrets(documents(spark, folder))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that repeat an earlier one exactly or nearly."""
    return repeated_lines(documents(spark, folder))


def suffix_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of documents without passages that earlier ones have."""
    return repeated_passages(documents(spark, folder))


def simhash_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose fingerprints of runs of three words differ in three bits at most."""
    return near_duplicates_by_fingerprint(documents(spark, folder))


def fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """Half of the documents rearranged so that their middle comes last, as digests of the new and the restored text."""
    return fill_in_middle_digests(documents(spark, folder))
