"""Cuts a corpus into shards that all hold the same mixture of sources.

Rows are shuffled by a seeded hash within their source and placed at the fraction of
their source that precedes them; sorting by that fraction interleaves the sources in
proportion, so any contiguous cut of the order holds the mixture of the whole.

Ranks are counted without gathering a source, or the corpus, in one task: rows fall
into narrow ranges of the sort key, ranges are counted (one row per range), and a row's
rank is the sum of the ranges before it plus its place within its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesledger.llm.storage import stored

#: Ranges that the sort keys are cut into; one range holds this fraction of the largest source.
RANGES = 4096


def _ranked(rows: DataFrame, group: list[str], span: Column, order: list[str], rank: str, total: str) -> DataFrame:
    """Adds the rank of each row from 0 within its group, ordered by ``span`` and then ``order``, and the group's size."""
    rows = rows.withColumn("_span", span)
    counts = rows.groupBy(*group, "_span").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        *[F.col(c).alias(f"_{c}") for c in group],
        F.col("_span").alias("_from"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
        F.sum("_n").over(Window.partitionBy(*group)).alias(total),
    )
    within = F.row_number().over(Window.partitionBy(*group, "_span").orderBy(*order)) - 1
    same = F.col("_span") == F.col("_from")
    for c in group:
        same &= F.col(c) == F.col(f"_{c}")
    return (
        rows.withColumn("_within", within)
        .join(starts, same)
        .withColumn(rank, F.col("_before") + F.col("_within"))
        .drop("_span", "_from", "_before", "_within", *[f"_{c}" for c in group])
    )


def interleaved_shards(docs: DataFrame, n_shards: int, seed: int = 17, source: str = "source") -> DataFrame:
    """Every row's ``doc_id``, ``size``, ``text_crc32``, ``source``, ``shard`` and ``slot``.

    Shard sizes differ by at most one row; slots count from 0 in each shard.  ``size`` is
    the text's UTF-8 bytes plus one and a null text has none.  Rows without a source form
    a source of their own.  Repeated rows are all placed; which of them comes first makes
    no difference.  An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.coalesce(F.col(source).cast("string"), F.lit("")).alias("source"),
    )
    rows = stored(rows.withColumn("_draw", F.xxhash64(F.lit(seed), "doc_id", "text_crc32")), "shard-rows")
    span = F.floor(F.col("_draw") / F.lit(2.0**64 / RANGES)).cast("int")
    ranked = _ranked(rows, ["source"], span, ["_draw", "doc_id", "text_crc32"], "_rank", "_of")
    ranked = ranked.withColumn("_part", (F.col("_rank") + 0.5) / F.col("_of")).withColumn("_all", F.lit(0))
    span = F.floor(F.col("_part") * RANGES).cast("int")
    placed = _ranked(ranked, ["_all"], span, ["_part", "source", "_draw", "doc_id"], "_place", "_rows")
    shard = F.floor(F.col("_place") * n_shards / F.col("_rows"))
    first = F.ceil(shard * F.col("_rows") / n_shards)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        "source",
        shard.cast("int").alias("shard"),
        (F.col("_place") - first).cast("long").alias("slot"),
    )
