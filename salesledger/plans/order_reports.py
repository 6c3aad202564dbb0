"""Reports over the raw order feed: current orders, audits, cohorts and tenure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesledger.functions import columns as C
from salesledger.operators import orders as od
from salesledger.operators import plausibility as pl
from salesledger.sources import Tables


def current_sales_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per order id: the highest revision, repeated deliveries removed."""
    return od.current_orders(Tables(spark, tables_dir).salesorderheader)


def order_status_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current orders and their value per order month and status."""
    current = od.current_orders(Tables(spark, tables_dir).salesorderheader)
    return current.groupBy(C.month_label("order_date").alias("order_month"), "status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_due").cast("decimal(38,4)").alias("total_due_sum"),
    )


def duplicate_order_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order month: repeated rows, revised orders and the revenue they overstate."""
    orders = Tables(spark, tables_dir).salesorderheader
    month = C.month_label("order_date").alias("order_month")
    # Copies share (id, revision); reduce to one row per copy set first.
    copy_sets = orders.groupBy(month, "sales_order_id", "revision_number").agg(
        F.count(F.lit(1)).alias("copies"), F.sum("total_due").alias("amount")
    )
    per_order = copy_sets.groupBy("order_month", "sales_order_id").agg(
        F.count(F.lit(1)).alias("revisions"),
        F.sum(F.col("copies") - 1).alias("repeats"),
        F.sum("copies").alias("rows"),
        F.sum("amount").alias("amount"),
    )
    raw = per_order.groupBy("order_month").agg(
        F.sum("rows").alias("total_rows"),
        F.sum("repeats").alias("repeat_rows"),
        F.count(F.when(F.col("revisions") > 1, 1)).alias("revised_orders"),
        F.sum("amount").alias("raw_amount"),
    )
    current = (
        od.current_orders(orders)
        .groupBy(C.month_label("order_date").alias("current_month"))
        .agg(F.sum("total_due").alias("current_amount"))
    )
    joined = raw.join(current, raw["order_month"].eqNullSafe(current["current_month"]), "left")
    return joined.select(
        "order_month",
        F.col("total_rows").cast("long"),
        F.col("repeat_rows").cast("long"),
        "revised_orders",
        (F.col("raw_amount") - F.coalesce("current_amount", F.lit(0))).cast("decimal(38,4)").alias("overstatement"),
    )


def order_arrival_lag(spark: SparkSession, tables_dir: str, late_days: int = 30) -> DataFrame:
    """Per order month: rows recorded more than ``late_days`` days late and the longest delay."""
    orders = Tables(spark, tables_dir).salesorderheader.where(F.col("order_date").isNotNull())
    late = F.col("modified_date") > C.days_before("order_date", -late_days)
    return orders.groupBy(C.month_label("order_date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(late, 1)).alias("late_rows"),
        F.max(od.days_between("order_date", "modified_date")).alias("max_lag_days"),
    )


def monthly_revenue_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue of each order month as known at the end of each later month, and how it changed."""
    return od.revenue_restatements(Tables(spark, tables_dir).salesorderheader)


def implausible_orders(spark: SparkSession, tables_dir: str, spreads: float = 2.9) -> DataFrame:
    """Current orders whose amount is almost certainly an entry error, with the usual amount."""
    return pl.implausible_orders(Tables(spark, tables_dir).salesorderheader, spreads)


def customer_tenure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: first and last order date, tenure in days and months with orders."""
    orders = Tables(spark, tables_dir).salesorderheader.where(F.col("customer_id").isNotNull())
    firsts = orders.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count_distinct(C.month_label("order_date")).alias("active_months"),
    )
    return firsts.select(
        "customer_id",
        "first_order_date",
        "last_order_date",
        od.days_between("first_order_date", "last_order_date").alias("tenure_days"),
        "active_months",
    )


def _months_with_first(orders: DataFrame) -> DataFrame:
    # A customer has at most one row per calendar month here, so the window
    # partition stays small even for the busiest customer.
    pairs = od.customer_months(orders)
    return pairs.withColumn("first_index", F.min("month_index").over(Window.partitionBy("customer_id")))


def first_order_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers of each first-order month who order again n calendar months later."""
    pairs = _months_with_first(Tables(spark, tables_dir).salesorderheader)
    return pairs.groupBy(
        od.month_text(F.col("first_index")).alias("cohort_month"),
        (F.col("month_index") - F.col("first_index")).cast("int").alias("months_since"),
    ).agg(F.count(F.lit(1)).alias("customers"))


def new_vs_returning_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month: ordering customers, those ordering for the first time, and returning ones."""
    pairs = _months_with_first(Tables(spark, tables_dir).salesorderheader)
    monthly = pairs.groupBy(od.month_text(F.col("month_index")).alias("order_month")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("month_index") == F.col("first_index"), 1)).alias("new_customers"),
    )
    return monthly.withColumn("returning_customers", F.col("customers") - F.col("new_customers"))


def revenue_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per territory and year: the biggest customer and the share of revenue they bring."""
    orders = Tables(spark, tables_dir).salesorderheader.where(
        F.col("customer_id").isNotNull() & F.col("territory_id").isNotNull() & F.col("order_date").isNotNull()
    )
    per_customer = orders.groupBy("territory_id", F.year("order_date").alias("order_year"), "customer_id").agg(
        F.sum("total_due").alias("amount")
    )
    # Largest amount first; on equal amounts the lower customer id wins.
    ordering = F.struct(F.col("amount"), -F.col("customer_id"))
    top = per_customer.groupBy("territory_id", "order_year").agg(
        F.max_by("customer_id", ordering).alias("top_customer_id"),
        F.max("amount").alias("top_amount"),
        F.sum("amount").alias("total_amount"),
    )
    return top.select(
        "territory_id",
        "order_year",
        "top_customer_id",
        F.col("top_amount").cast("decimal(38,4)").alias("top_amount"),
        F.col("total_amount").cast("decimal(38,4)").alias("total_amount"),
        F.when(
            F.col("total_amount") != 0, F.col("top_amount").cast("double") / F.col("total_amount").cast("double")
        ).alias("top_share"),
    )


def approx_heavy_customers(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Customers who each account for at least ``share`` of all order rows."""
    from salesledger.operators.sketches import heavy_keys

    return heavy_keys(Tables(spark, tables_dir).salesorderheader, "customer_id", share)


def sample_orders_by_territory(
    spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 7
) -> DataFrame:
    """A seeded one-percent sample of order rows, kept independently within every territory."""
    from salesledger.operators.sketches import stratified_sample

    return stratified_sample(Tables(spark, tables_dir).salesorderheader, fraction, seed)
