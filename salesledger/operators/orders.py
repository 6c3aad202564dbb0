"""Order-feed operators: current revisions, validation, audits and customer timelines.

The order table is the one large fact table.  It can hold exact repeats and
several revisions of an order, and one customer may own a large share of all
rows, so every operator here aggregates partially before it shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesledger.functions import columns as C
from salesledger.sources.schemas import ORDER_COLUMNS

MICROS_PER_DAY = 86_400_000_000

REASON_MISSING_ORDER_DATE = "missing_order_date"
REASON_MISSING_CUSTOMER = "missing_customer"
REASON_AMOUNT_MISMATCH = "amount_mismatch"


def current_orders(orders: DataFrame) -> DataFrame:
    """One row per order id: its highest revision, repeats collapsed, columns as stored.

    Rows sharing id and revision are identical, so which copy survives does
    not matter.  Spark applies the top-1 limit inside each input partition
    before the shuffle, so repeats and old revisions are not moved.
    """
    w = Window.partitionBy("sales_order_id").orderBy(F.col("revision_number").desc())
    return (
        orders.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .select(*[c for c in orders.columns if c != "_rank"])
    )


def rejection_reason(orders: DataFrame | None = None) -> Column:
    """The first validation rule an order row breaks, or NULL for a valid row.

    Rules in order: a missing order date, a missing customer, and a total
    that differs from ``sub_total + tax_amt + freight`` computed exactly.
    """
    exact_total = F.col("sub_total") + F.col("tax_amt") + F.col("freight")
    return (
        F.when(F.col("order_date").isNull(), F.lit(REASON_MISSING_ORDER_DATE))
        .when(F.col("customer_id").isNull(), F.lit(REASON_MISSING_CUSTOMER))
        .when(~F.col("total_due").eqNullSafe(exact_total), F.lit(REASON_AMOUNT_MISMATCH))
    )


def valid_orders(orders: DataFrame) -> DataFrame:
    """Rows passing every rule, as stored, plus their ``order_month``."""
    return orders.where(rejection_reason().isNull()).select(
        *ORDER_COLUMNS, C.month_label("order_date").alias("order_month")
    )


def invalid_orders(orders: DataFrame) -> DataFrame:
    """Rows breaking a rule, with identity columns and the first rule broken."""
    return (
        orders.withColumn("reason", rejection_reason())
        .where(F.col("reason").isNotNull())
        .select("sales_order_id", "revision_number", "modified_date", "reason")
    )


def days_between(start: str, end: str) -> Column:
    """Whole days from ``start`` to ``end``, rounded down (negative when ``end`` is earlier)."""
    micros = F.timestamp_diff("MICROSECOND", F.col(start), F.col(end))
    return F.floor(micros / F.lit(float(MICROS_PER_DAY))).cast("long")


def month_index(ts: Column) -> Column:
    """Months since year 0 for a timestamp, so calendar months can be subtracted."""
    return F.year(ts) * 12 + F.month(ts) - 1


def customer_months(orders: DataFrame) -> DataFrame:
    """Distinct (customer, calendar month) pairs with a non-NULL customer and date.

    Each customer has at most one row per calendar month, so the result is
    small per customer however many orders that customer placed.
    """
    return (
        orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_id", month_index(F.col("order_date")).alias("month_index"))
        .distinct()
    )


def month_text(index: Column) -> Column:
    """Inverse of :func:`month_index` as ``yyyy-MM`` text."""
    year = F.floor(index / 12).cast("int")
    month = (index - year * 12 + 1).cast("int")
    return F.format_string("%04d-%02d", year, month)


def revenue_restatements(orders: DataFrame) -> DataFrame:
    """Orders and revenue of each order month as they were known at the end of each later month.

    A month's end knows an order by its highest revision recorded until then, so a revision may
    change an order's amount or move it to another order month.  There is one row for every
    month in which rows of an order month were recorded.  Repeated rows count once.
    """
    rows = orders.select(
        "sales_order_id",
        C.month_key("modified_date").alias("recorded"),
        F.struct("revision_number", C.month_key("order_date").alias("month"), "total_due").alias("known"),
    )
    # At most one row for each order and recorded month goes on.
    ends = rows.groupBy("sales_order_id", "recorded").agg(F.max("known").alias("known"))
    earlier = Window.partitionBy("sales_order_id").orderBy("recorded").rowsBetween(Window.unboundedPreceding, -1)
    changed = ends.withColumn("before", F.max("known").over(earlier)).where(
        F.col("before").isNull() | (F.col("known.revision_number") > F.col("before.revision_number"))
    )
    arrival = F.struct(F.col("known.month").alias("month"), F.lit(1).alias("orders"), F.col("known.total_due").alias("amount"))
    removal = F.struct(F.col("before.month").alias("month"), F.lit(-1).alias("orders"), (-F.col("before.total_due")).alias("amount"))
    steps = changed.select("recorded", F.explode(F.array(arrival, removal)).alias("step")).select("recorded", "step.*")
    seen = rows.select("recorded", F.col("known.month").alias("month")).distinct().withColumn("seen", F.lit(True))
    steps = steps.groupBy("month", "recorded").agg(F.sum("orders").alias("orders"), F.sum("amount").alias("amount"))
    # One row for each pair of months from here on.
    both = steps.join(seen, ["month", "recorded"], "full").where(F.col("month").isNotNull())
    until = Window.partitionBy("month").orderBy("recorded")
    known = both.select(
        "month",
        "recorded",
        "seen",
        F.sum("orders").over(until).alias("known_orders"),
        F.coalesce(F.sum("amount").over(until), F.lit(0)).cast("decimal(38,4)").alias("known_amount"),
    ).where("seen")
    change = F.col("known_amount") - F.coalesce(F.lag("known_amount").over(until), F.lit(0))
    return known.select(
        C.month_key_label("month").alias("order_month"),
        C.month_key_label("recorded").alias("recorded_month"),
        F.coalesce("known_orders", F.lit(0)).alias("known_orders"),
        "known_amount",
        change.cast("decimal(38,4)").alias("change"),
    )
