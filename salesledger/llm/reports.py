"""The corpus operators over a folder of tables, each a function of ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesledger.llm.decontamination import leak_report
from salesledger.llm.line_dedup import drop_common_lines
from salesledger.llm.mixing import copies, fitted_rates, reached_shares
from salesledger.llm.near_duplicates import near_duplicate_groups
from salesledger.llm.quality_ranking import CUT as QUALITY_CUT
from salesledger.llm.quality_ranking import quality_scores
from salesledger.llm.quality_rules import apply_rules, certified_levels, severity
from salesledger.llm.sharding import interleaved_shards
from salesledger.llm.storage import shared_path, stored
from salesledger.llm.suffix_tree import language_scores
from salesledger.llm.text_metrics import with_metrics
from salesledger.llm.token_files import read_documents, write_token_files
from salesledger.llm.toxicity import CUT as TOXIC_CUT
from salesledger.llm.toxicity import toxicity_scores

#: Target shares of the tokens of each language in the training mixture.
LANGUAGE_TARGETS = {"en": 0.50, "de": 0.19, "fr": 0.18, "es": 0.13}


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(folds: int) -> Column:
    """The fold of a row, from the crc32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text counts of every document and whether the certified quality rules keep it."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("stratum"))
    measured = stored(with_metrics(docs, "doc_id", "stratum"), "text-metrics")
    labels = read(spark, tables_dir, "labels").select("doc_id", "quality")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    judged = measured.where(~failed).withColumn("severity", severity()).join(labels, "doc_id")
    return apply_rules(measured, certified_levels(judged)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & F.col("rules_kept")).alias("kept"),
        "level",
    )


def corpus_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen shards of equal row counts that all hold the corpus's mixture of sources."""
    return interleaved_shards(read(spark, tables_dir, "documents"), 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source"
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the benchmark items of which it holds a passage."""
    return leak_report(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates of every document, and the one that stays."""
    return near_duplicate_groups(read(spark, tables_dir, "documents"))


def common_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document loses to the corpus's common lines, and a digest of the rest."""
    return drop_common_lines(read(spark, tables_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    )


def token_file_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in the token files and a checksum of its ids, read back from them."""
    docs = read(spark, tables_dir, "documents")
    path = shared_path(docs, "token-files")
    write_token_files(docs, path, tokenizer_path(), end_id=2, by_word=True)
    return read_documents(spark, path)


def mixture_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document enters the mixture that meets the language targets, and the shares reached."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    labelled = docs.select("text", F.col("lang").alias("domain"))
    rated = fitted_rates(docs, labelled, LANGUAGE_TARGETS, low=1.0)
    reached = reached_shares(rated, LANGUAGE_TARGETS)
    return rated.select(
        "doc_id",
        F.col("_tokens").alias("n_words"),
        *[(F.get("_posterior", F.lit(i)) / 100).alias(f"p_{name}") for i, name in enumerate(sorted(LANGUAGE_TARGETS))],
        F.col("_rate").alias("rate"),
        copies(17).alias("copies"),
        *[F.lit(share).alias(f"reached_{name}") for name, share in reached.items()],
    )


def quality_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labels outside the held-out fold."""
    held_out = fold(4) == 2
    labels = read(spark, tables_dir, "labels").where(~held_out)
    scores = quality_scores(read(spark, tables_dir, "documents"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= QUALITY_CUT).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log10 probability of every document under models of the documents outside the held-out fold."""
    docs, held_out = read(spark, tables_dir, "documents"), fold(7) == 2
    scores = language_scores(docs, docs.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def toxicity_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels outside the held-out fold."""
    held_out = fold(3) == 1
    labels = read(spark, tables_dir, "labels").where(~held_out)
    scores = toxicity_scores(read(spark, tables_dir, "documents").select("doc_id", "text"), labels)
    score = F.col("_toxicity")
    return scores.select("doc_id", held_out.alias("held_out"), score.alias("score"), (score >= TOXIC_CUT).cast("int").alias("predicted"))
