"""Finds the rows of a wide table that have one of many keys without shuffling the others."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits for each key, and most bits of all, which bounds the broadcast to 32 MB.
BITS_PER_KEY, MOST_BITS = 16, 1 << 28


def set_aside(rows: DataFrame, *used: str) -> tuple[DataFrame, list[Column]]:
    """``rows`` with numbers for names, except those ``used``, and the columns that give the names back.

    Whatever the columns of ``rows`` are called, they can't clash with a step's own.
    """
    names = {c: c if c in used else f"column_{i}_" for i, c in enumerate(rows.columns)}
    return rows.select(*[F.col(f"`{c}`").alias(n) for c, n in names.items()]), [F.col(n).alias(c) for c, n in names.items()]


def marked(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Adds ``_maybe`` to ``rows``: false only where ``key`` is surely not among ``keys``.

    The keys are hashed into a bitmap of bounded size that is broadcast.  Rows marked true
    still need an exact join; with very many keys more rows are marked, and nothing is lost.
    """
    wanted = max(1 << 15, BITS_PER_KEY * keys.count())
    place = F.pmod(F.xxhash64(key), F.lit(min(MOST_BITS, 1 << math.ceil(math.log2(wanted))))) + 1
    bitmap = keys.groupBy(F.bitmap_bucket_number(place).alias("_range")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("_bits")
    )
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substr("_bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = F.coalesce(F.pmod(F.floor(byte / F.pow(F.lit(2), bit % 8)), F.lit(2)) == 1, F.lit(False))
    return (
        rows.join(F.broadcast(bitmap), F.bitmap_bucket_number(place) == F.col("_range"), "left")
        .withColumn("_maybe", is_set)
        .drop("_range", "_bits")
    )


def rows_with(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is among ``keys``; a null key never is."""
    rows, named = set_aside(rows, key)
    return marked(rows, keys, key).where("_maybe").join(keys, key, "left_semi").select(*named)


def rows_without(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is not among ``keys``, those with a null key included."""
    rows, named = set_aside(rows, key)
    told = marked(rows, keys, key)
    checked = told.where("_maybe").join(keys, key, "left_anti")
    return told.where("not _maybe").unionByName(checked).select(*named)
