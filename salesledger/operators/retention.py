"""Data protection: records to remove after a retention period, and extracts without personal traits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesledger.operators.customers import customer_order_stats


def expired_customers(orders: DataFrame, before: Column) -> DataFrame:
    """Customers whose last order is earlier than ``before``; those without dated orders never expire."""
    return customer_order_stats(orders).where(F.col("customer_id").isNotNull() & (F.col("date_last_order") < before)).select("customer_id")


def only_used_by(links: DataFrame, expired: DataFrame, key: str) -> DataFrame:
    """The values of ``key`` that ``links`` gives to expired customers and to nobody else."""
    # One row for each value and kind of customer travels on.
    marked = links.join(expired.withColumn("_expired", F.lit(True)), "customer_id", "left")
    return marked.groupBy(key).agg(F.count_if(F.col("_expired").isNull()).alias("_others")).where("_others = 0").select(key)


def anonymous_traits(people: DataFrame, traits: list[str], widen: list[str], k: int = 10) -> DataFrame:
    """The rows whose combination of ``traits`` at least ``k`` rows share.

    Rows left over are compared again among themselves with the first trait of ``widen`` set to
    null, then with the next one as well.  Those still left over are withheld.  Null values are
    alike.
    """
    released, left = None, people
    for hidden in [None, *widen]:
        if hidden:
            left = left.withColumn(hidden, F.lit(None).cast(people.schema[hidden].dataType))
        cell = F.struct(*traits)
        cells = left.groupBy(cell.alias("_cell")).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") >= k).select("_cell")
        common = left.withColumn("_cell", cell).join(cells, "_cell", "left_semi").drop("_cell")
        left = left.withColumn("_cell", cell).join(cells, "_cell", "left_anti").drop("_cell")
        released = common if released is None else released.unionByName(common)
    return released


def keyed_hash(value: Column, secret: str) -> Column:
    """The HMAC-SHA256 of a text under ``secret``, in hexadecimal digits."""
    key = secret.encode()
    if len(key) > 64:
        raise ValueError("a secret has at most 64 bytes")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key.ljust(64, b"\0"))) for pad in (0x36, 0x5C))
    digest = F.unhex(F.sha2(F.concat(inner, value.cast("string").cast("binary")), 256))
    return F.sha2(F.concat(outer, digest), 256)
