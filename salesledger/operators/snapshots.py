"""What was known of each customer's orders at the start of every month, to train lapse models on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesledger.functions.columns import days_before
from salesledger.operators.orders import current_orders, month_index, month_text


def known_versions(orders: DataFrame) -> DataFrame:
    """One row per order revision, with ``superseded``, when a higher revision was first recorded."""
    # Rows that repeat a revision are equal.
    single = orders.groupBy("sales_order_id", "revision_number").agg(
        *[F.first(c).alias(c) for c in ("customer_id", "order_date", "total_due", "modified_date")]
    )
    higher = Window.partitionBy("sales_order_id").orderBy(F.desc("revision_number")).rowsBetween(Window.unboundedPreceding, -1)
    return single.withColumn("superseded", F.min("modified_date").over(higher))


def lapse_snapshots(orders: DataFrame, cutoff: Column, days: int = 365, recent_days: int = 90) -> DataFrame:
    """Each active customer's order history as known at every month start up to ``cutoff``, and who lapsed.

    A customer is active with an order in the ``days`` before a month start, and has lapsed
    when no current order follows in the ``days`` from it.  Every order adds to the few months
    that it is recent in or saves from a lapse, and its first and last month to a running count,
    so the work grows with the orders and not with their number times the months.
    """
    start = F.make_timestamp_ntz(F.floor(F.col("month") / 12).cast("int"), (F.col("month") % 12 + 1).cast("int"), *[F.lit(x) for x in (1, 0, 0, 0)])
    last = month_index(cutoff)

    def months(low: Column, high: Column) -> Column:
        return F.explode(F.when(low <= high, F.sequence(low, high))).alias("month")

    versions = known_versions(orders).where("customer_id is not null and order_date is not null")
    first = month_index(F.greatest("modified_date", "order_date")) + 1
    until = F.coalesce(month_index(F.col("superseded")), last)
    versions = versions.withColumns({"first": first, "until": F.least(until, last)}).where("first <= until")
    recent = versions.select(
        "customer_id", "order_date", "total_due", months(F.col("first"), F.least("until", month_index(days_before("order_date", -days))))
    )
    recent = recent.select(
        "customer_id",
        "month",
        F.lit(0).alias("change"),
        F.lit(1).alias("orders_365"),
        (F.col("order_date") >= days_before(start, recent_days)).cast("int").alias("orders_90"),
        F.col("total_due").alias("amount"),
        "order_date",
    )
    steps = F.explode(F.array(F.struct(F.col("first").alias("month"), F.lit(1).alias("change")), F.struct((F.col("until") + 1).alias("month"), F.lit(-1).alias("change"))))
    changes = versions.select("customer_id", steps.alias("step")).select("customer_id", "step.*")
    # Month starts from which an order is at most so many days away.
    current = current_orders(orders.select("sales_order_id", "revision_number", "customer_id", "order_date"))
    current = current.where("customer_id is not null and order_date is not null")
    earliest = days_before("order_date", days)
    on_start = (F.date_trunc("month", earliest).cast("timestamp_ntz") == earliest).cast("int")
    saved = current.select("customer_id", months(month_index(earliest) + 1 - on_start, F.least(month_index(F.col("order_date")), last)))
    saved = saved.withColumn("again", F.lit(1))
    rows = recent.unionByName(changes, allowMissingColumns=True).unionByName(saved, allowMissingColumns=True)
    sums = rows.groupBy("customer_id", "month").agg(
        F.sum("change").alias("change"),
        F.sum("orders_90").alias("orders_90"),
        F.sum("orders_365").alias("orders_365"),
        F.sum("amount").cast("decimal(38,4)").alias("amount_365"),
        F.max("order_date").alias("latest"),
        F.max("again").alias("again"),
    )
    running = F.sum("change").over(Window.partitionBy("customer_id").orderBy("month"))
    age = F.timestamp_diff("DAY", F.col("latest"), start)
    # The last recent day ends with the window, to the second.
    recent_enough = F.col("latest") >= days_before(start, days)
    return (
        sums.withColumn("orders_all", running)
        .where((F.col("orders_365") > 0) & recent_enough)
        .select(
            month_text(F.col("month")).alias("snapshot_month"),
            "customer_id",
            "orders_90",
            "orders_365",
            "orders_all",
            "amount_365",
            age.alias("days_since_last"),
            F.col("again").isNull().alias("lapsed"),
        )
    )
