"""Approximate aggregates and sampling over the order feed.

Each returns results with a stated error bound at a fraction of the cost of
the exact computation: sketches merge partial states instead of shuffling
every value.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spend_quantiles(
    profile: DataFrame,
    by: str = "country",
    value: str = "total_amount",
    quantiles: Sequence[float] = (0.5, 0.9, 0.99),
    names: Sequence[str] = ("p50", "p90", "p99"),
    accuracy: int = 10_000,
) -> DataFrame:
    """Per group, the exact row count and estimated quantiles of ``value``.

    ``percentile_approx`` keeps a Greenwald-Khanna summary per group; with
    ``accuracy`` a its rank error is at most 1/a of the group, and every
    returned value is one of the group's own values.
    """
    estimate = F.percentile_approx(F.col(value).cast("double"), list(quantiles), accuracy)
    summary = profile.groupBy(by).agg(F.count(F.lit(1)).alias("customers"), estimate.alias("_q"))
    return summary.select(by, "customers", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def heavy_keys(df: DataFrame, key: str, share: float = 0.01) -> DataFrame:
    """Keys holding about ``share`` of the rows with a non-NULL key, with their estimated row counts.

    One pass keeps a frequent-items sketch of fixed size in each task; the
    merged sketch's error is well below a quarter of ``share``, so keys from
    three quarters of the share on are returned and none above it is missed.
    """
    items, tracked = math.ceil(2 / share), math.ceil(100 / share)
    summary = df.where(F.col(key).isNotNull()).agg(
        F.expr(f"approx_top_k({key}, {items}, {tracked})").alias("_top"), F.count(F.lit(1)).alias("_total")
    )
    return (
        summary.select("_total", F.explode("_top").alias("_top"))
        .where(F.col("_top.count") >= F.col("_total") * F.lit(0.75 * share))
        .select(F.col("_top.item").alias(key), F.col("_top.count").cast("double").alias("approx_rows"))
    )


def stratified_sample(df: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Keep each row of a table read from files independently with probability ``fraction``.

    The draw is a hash of the seed and the row's place in its file, so every
    stratum (here every territory, NULL included) has an expected share of
    ``fraction``, repeated rows are drawn apart, and the same files and seed
    give the same sample however Spark splits them.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index")), F.lit(1_000_000))
    return df.where(draw < F.lit(fraction * 1_000_000))
