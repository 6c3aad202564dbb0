"""Orders whose amount is almost certainly an entry error."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesledger.operators.orders import current_orders


def implausible_orders(orders: DataFrame, spreads: float = 2.9) -> DataFrame:
    """Current orders that come to far more than others placed the same way, online or not.

    Amounts vary by factors, so they are compared by their logarithms: an order is implausible
    when it lies more than ``spreads`` standard deviations above the median.  Both come from
    medians, which errors can't move however large they are.  ``usual_amount`` is the median.
    """
    amounts = current_orders(orders.select("sales_order_id", "revision_number", "online_order_flag", "total_due")).where("total_due > 0")
    amounts = amounts.withColumn("_log", F.ln(F.col("total_due").cast("double")))

    def middle(column: str) -> Column:
        return F.percentile_approx(column, 0.5, 10_000)

    # Two rows each, which are broadcast: a shuffle by the flag would give all orders to two tasks.
    medians = amounts.groupBy("online_order_flag").agg(middle("_log").alias("_median"))
    away = amounts.join(F.broadcast(medians), "online_order_flag").withColumn("_away", F.abs(F.col("_log") - F.col("_median")))
    # The median distance of a normal distribution is 0.6745 standard deviations.
    limits = away.groupBy("online_order_flag").agg(
        F.max("_median").alias("_median"), (F.max("_median") + spreads / 0.6745 * middle("_away")).alias("_limit")
    )
    return (
        amounts.join(F.broadcast(limits), "online_order_flag")
        .where((F.col("_log") > F.col("_limit")) & (F.col("_log") > F.col("_median")))
        .select("sales_order_id", "total_due", F.exp("_median").alias("usual_amount"))
    )
