"""Prepares a corpus for training: from raw documents to token files.

Each stage takes ``(spark, docs, tables_dir)`` and returns a table; :func:`run` writes it and
gives it to the next stage.  All stages but the last return rows of ``documents``.

A null text counts as empty.  Rows may repeat, have null ids and further columns of any name;
of repeated rows one stays.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesledger.llm.decontamination import without_leaks
from salesledger.llm.mixing import mixed
from salesledger.llm.near_duplicates import without_near_duplicates
from salesledger.llm.reports import LANGUAGE_TARGETS, read, tokenizer_path
from salesledger.llm.storage import shared_path, stored
from salesledger.llm.token_files import read_documents, write_token_files
from salesledger.llm.toxicity import without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject."""
    return without_toxic(docs, read(spark, tables_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return without_leaks(docs, read(spark, tables_dir, "benchmark"))


def mix_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document, repeated where its language is short of its target."""
    return mixed(docs, docs.select("text", F.col("lang").alias("domain")), LANGUAGE_TARGETS, low=1.0)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place and checksum of every document in the token files written."""
    path = shared_path(docs, "token-files")
    write_token_files(docs, path, tokenizer_path(), end_id=2, by_word=True)
    return read_documents(spark, path)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("language mixture", mix_languages),
    ("token files", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``; the result is that of the last."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
