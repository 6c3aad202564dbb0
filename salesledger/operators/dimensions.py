"""Joining large tables on keys that may hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def hot_keys(
    fact: DataFrame, key: str, hot_share: float = 0.01, sample_fraction: float = 0.01, seed: int = 20231
) -> list:
    """Values of ``key`` that hold about ``hot_share`` of the rows or more, found on a sample.

    Keys whose sampled count reaches half the share are taken, of which there
    are at most ``2 / hot_share``.  The list only steers how a join is
    executed: a hot key the sample misses is joined the ordinary way, so
    results never depend on it.  It is returned as plain values so that every
    part of a split join sees exactly the same keys.
    """
    sampled = fact.select(key).sample(fraction=sample_fraction, seed=seed)
    total = sampled.select(F.count(F.lit(1))).scalar()
    found = (
        sampled.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") * 2 >= total * hot_share)
        .collect()
    )
    return [row[0] for row in found]


def join_splitting_hot_keys(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    how: str = "inner",
    hot_share: float = 0.01,
    hot: list | None = None,
) -> DataFrame:
    """Join a large fact to a dimension keyed uniquely by ``key``, splitting hot keys off.

    The hot keys (see :func:`hot_keys`, or the given ``hot`` list) and their
    dimension rows are a small broadcast; their fact rows join by broadcast
    where they already are, and only the remaining rows, NULL keys included,
    take the ordinary shuffle join, so no single task receives a hot key
    whole.  Both parts are cut by the same small local table of the listed
    keys, so every fact row is joined exactly once.
    """
    hot = hot_keys(fact, key, hot_share) if hot is None else hot
    if not hot:
        return fact.join(dim, key, how)
    spark = fact.sparkSession
    listed = F.broadcast(spark.createDataFrame([(v,) for v in hot], StructType([fact.schema[key]])))
    hot_part = fact.join(listed, key, "left_semi").join(F.broadcast(dim.join(listed, key, "left_semi")), key, how)
    cold_part = fact.join(listed, key, "left_anti").join(dim, key, how)
    return hot_part.unionByName(cold_part)
