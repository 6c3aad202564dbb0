"""Monthly sales operators: roll-ups, running totals and period ranks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesledger.functions import columns as C

REGION_KEYS: tuple[str, ...] = ("country_region_code", "region")


def orders_in_territories(orders: DataFrame, territories: DataFrame) -> DataFrame:
    """Order rows with their territory's country code, name and group.

    Rows with a NULL or unknown territory drop out.  The territory table is
    a small dimension, which Spark broadcasts from its own size estimate.
    """
    dims = (
        territories.select(
            "territory_id",
            "country_region_code",
            F.col("name").alias("region"),
            "territory_group",
        )
    )
    return orders.join(dims, "territory_id")


def monthly_rollup(
    orders: DataFrame,
    keys: Sequence[str] = REGION_KEYS,
    month: Column | None = None,
    distinct_counts: dict[str, str] | None = None,
    amount: str = "total_due",
) -> DataFrame:
    """Per order month and ``keys``: exact distinct counts and revenue in whole units.

    ``distinct_counts`` maps an output name to the column whose distinct
    non-NULL values it counts; by default orders, customers and sales people.
    Revenue is the exact decimal sum over every row, rounded half away from
    zero and returned as a 64-bit integer.  Spark deduplicates each counted
    column on (group, value) before the final aggregate, so a very large
    group is spread over many tasks.
    """
    if distinct_counts is None:
        distinct_counts = {
            "number_orders": "sales_order_id",
            "number_customers": "customer_id",
            "number_salespersons": "sales_person_id",
        }
    aggs = [F.count_distinct(col).alias(name) for name, col in distinct_counts.items()]
    aggs.append(C.whole_amount(F.sum(amount)).alias("total_amount"))
    if month is not None:
        return orders.groupBy(month.alias("order_month"), *keys).agg(*aggs)
    # Group on the integer month and format the label once per group.
    rolled = orders.groupBy(C.month_key("order_date").alias("_month"), *keys).agg(*aggs)
    return rolled.select(
        C.month_key_label("_month").alias("order_month"), *keys, *distinct_counts, "total_amount"
    )


def running_total(
    df: DataFrame,
    keys: Sequence[str] = REGION_KEYS,
    order: str = "order_month",
    value: str = "total_amount",
    name: str = "cumulative_total_with_tax",
) -> DataFrame:
    """Adds the cumulative sum of ``value`` over ``order`` within each ``keys`` group.

    Ascending order puts a NULL period first.  Periods are unique within a
    group, so a row frame equals the SQL default range frame.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order).asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return df.withColumn(name, F.sum(value).over(w).cast("long"))


def rank_periods(
    df: DataFrame,
    keys: Sequence[str] = REGION_KEYS,
    by: str = "number_orders",
    name: str = "country_sales_rank",
) -> DataFrame:
    """Ranks the rows of each ``keys`` group by ``by``, largest first, ties sharing a rank with gaps."""
    return df.withColumn(name, F.rank().over(Window.partitionBy(*keys).orderBy(F.col(by).desc())))
