"""Monthly sales reports per sales region, territory group, sales person and type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesledger.functions import columns as C
from salesledger.operators import sales as sa
from salesledger.operators import tax as tx
from salesledger.operators.dimensions import join_splitting_hot_keys
from salesledger.sources import Tables

MONTHLY_COLUMNS: tuple[str, ...] = (
    "order_month",
    "country_region_code",
    "region",
    "number_orders",
    "number_customers",
    "number_salespersons",
    "total_amount",
)


def regional_monthly(orders: DataFrame, territories: DataFrame) -> DataFrame:
    """Monthly regional figures over the given order rows (all rows or current ones)."""
    return sa.monthly_rollup(sa.orders_in_territories(orders, territories)).select(*MONTHLY_COLUMNS)


def _cumulative(t: Tables) -> DataFrame:
    return sa.running_total(regional_monthly(t.salesorderheader, t.salesterritory))


def _tax_profile(t: Tables) -> DataFrame:
    return tx.country_tax_profile(tx.province_max_tax(t.salestaxrate, t.stateprovince))


def monthly_sales(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Orders, customers, sales people and revenue per order month and sales region."""
    t = Tables.of(spark, tables_dir)
    return regional_monthly(t.salesorderheader, t.salesterritory)


def cumulative_monthly_sales(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Monthly regional sales with each region's running revenue total."""
    return _cumulative(Tables.of(spark, tables_dir))


def ranked_monthly_sales(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Monthly regional sales with running revenue and each month's rank by order count."""
    return sa.rank_periods(_cumulative(Tables.of(spark, tables_dir)), by="number_orders")


def _with_tax(t: Tables, country: str | None) -> DataFrame:
    sales = _cumulative(t)
    if country is not None:
        sales = sales.where(F.col("country_region_code") == country)
    profile = _tax_profile(t)
    return (
        sa.rank_periods(sales.join(profile, "country_region_code", "left"), by="total_amount")
        .select(
            *MONTHLY_COLUMNS,
            "cumulative_total_with_tax",
            "mean_tax_rate",
            "perc_provinces_w_tax",
            "country_sales_rank",
        )
        .orderBy(F.col("order_month").asc_nulls_first(), "country_region_code", "region")
    )


def monthly_sales_with_tax(spark: SparkSession, tables_dir: str | Tables, country: str = "US") -> DataFrame:
    """One country's monthly regional sales with its tax profile and each month's revenue rank."""
    return _with_tax(Tables.of(spark, tables_dir), country)


def monthly_sales_with_tax_all_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly sales-with-tax report for every country at once."""
    return _with_tax(Tables(spark, tables_dir), None)


def province_max_tax(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest sales tax rate of every province, NULL where it has none."""
    t = Tables(spark, tables_dir)
    return tx.province_max_tax(t.salestaxrate, t.stateprovince)


def country_tax_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean province tax maximum and share of provinces with a rate, per country."""
    return _tax_profile(Tables(spark, tables_dir))


def salesperson_monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, customers and revenue per sales person and month, ranked by revenue within the month."""
    orders = Tables(spark, tables_dir).salesorderheader.where(F.col("sales_person_id").isNotNull())
    monthly = sa.monthly_rollup(
        orders,
        keys=("sales_person_id",),
        distinct_counts={"number_orders": "sales_order_id", "number_customers": "customer_id"},
    )
    return sa.rank_periods(monthly, keys=("order_month",), by="total_amount", name="month_rank").select(
        "order_month", "sales_person_id", "number_orders", "number_customers", "total_amount", "month_rank"
    )


def customer_type_monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly orders, customers and revenue per customer type as stored."""
    t = Tables(spark, tables_dir)
    orders = t.salesorderheader.where(F.col("customer_id").isNotNull()).select(
        C.month_label("order_date").alias("order_month"), "customer_id", "sales_order_id", "total_due"
    )
    typed = join_splitting_hot_keys(orders, t.customer_account.select("customer_id", "customer_type"), "customer_id")
    return typed.groupBy("order_month", "customer_type").agg(
        F.count_distinct("sales_order_id").alias("number_orders"),
        F.count_distinct("customer_id").alias("number_customers"),
        C.whole_amount(F.sum("total_due")).alias("total_amount"),
    )


def territory_group_monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales per territory group with a running revenue total per group."""
    t = Tables(spark, tables_dir)
    monthly = sa.monthly_rollup(sa.orders_in_territories(t.salesorderheader, t.salesterritory), keys=("territory_group",))
    return sa.running_total(monthly, keys=("territory_group",), name="running_total").select(
        "order_month",
        "territory_group",
        "number_orders",
        "number_customers",
        "number_salespersons",
        "total_amount",
        "running_total",
    )


def yearly_region_sales_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly revenue per sales region with the previous year's revenue and the growth."""
    t = Tables(spark, tables_dir)
    rows = sa.orders_in_territories(t.salesorderheader.where(F.col("order_date").isNotNull()), t.salesterritory)
    yearly = rows.groupBy(F.year("order_date").alias("order_year"), *sa.REGION_KEYS).agg(
        C.whole_amount(F.sum("total_due")).alias("total_amount")
    )
    # The frame holds exactly the row of the previous calendar year, if any.
    previous_year = Window.partitionBy(*sa.REGION_KEYS).orderBy("order_year").rangeBetween(-1, -1)
    with_previous = yearly.withColumn("previous_amount", F.max("total_amount").over(previous_year))
    prev = F.col("previous_amount")
    return with_previous.withColumn(
        "growth",
        F.when(prev != 0, (F.col("total_amount") - prev).cast("double") / prev.cast("double")),
    )


def rolling_12_month_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sales region and month, revenue over the trailing twelve calendar months."""
    from salesledger.operators.orders import month_index

    monthly = monthly_sales(spark, tables_dir).where(F.col("order_month").isNotNull())
    indexed = monthly.withColumn("_month", month_index(F.to_date(F.concat("order_month", F.lit("-01")))))
    trailing = Window.partitionBy(*sa.REGION_KEYS).orderBy("_month").rangeBetween(-11, 0)
    return indexed.select(
        "order_month",
        *sa.REGION_KEYS,
        "total_amount",
        F.sum("total_amount").over(trailing).cast("long").alias("rolling_12_amount"),
    )


def online_share_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of orders placed online per month and sales region."""
    t = Tables(spark, tables_dir)
    rows = sa.orders_in_territories(t.salesorderheader, t.salesterritory)
    monthly = rows.groupBy(C.month_label("order_date").alias("order_month"), *sa.REGION_KEYS).agg(
        F.count_distinct("sales_order_id").alias("number_orders"),
        F.count_distinct(F.when(F.col("online_order_flag"), F.col("sales_order_id"))).alias("online_orders"),
    )
    return monthly.withColumn(
        "online_share", F.col("online_orders").cast("double") / F.col("number_orders").cast("double")
    )


def unmatched_territory_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month and territory id, the order rows the regional reports drop for want of a territory."""
    t = Tables(spark, tables_dir)
    known = t.salesterritory.select("territory_id")
    dropped = t.salesorderheader.join(known, "territory_id", "left_anti")
    return dropped.groupBy(C.month_label("order_date").alias("order_month"), "territory_id").agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.sum("total_due").cast("decimal(38,4)").alias("total_due_sum"),
    )


def monthly_sales_current_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly regional sales over current orders only (highest revision, no repeats)."""
    from salesledger.operators.orders import current_orders

    t = Tables(spark, tables_dir)
    return regional_monthly(current_orders(t.salesorderheader), t.salesterritory)


def approx_monthly_distinct_customers(spark: SparkSession, tables_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct ordering customers per month and region, by an HLL sketch.

    One mergeable sketch per group replaces the exact count's shuffle of every
    (group, customer) pair: each task builds partial sketches and only those
    cross the network. The DataSketches HLL keeps an exact coupon list while a
    group is small, so small groups come out exact; ``lg_config_k`` = 14 gives
    a relative standard error of about 0.8% once the group is large.
    """
    t = Tables(spark, tables_dir)
    rows = sa.orders_in_territories(t.salesorderheader, t.salesterritory)
    return rows.groupBy(C.month_label("order_date").alias("order_month"), *sa.REGION_KEYS).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k)), F.lit(0))
        .cast("double")
        .alias("approx_customers")
    )


def salesperson_customer_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sales person and order year: orders, customers, new customers, revenue and revenue share.

    A customer is new for a sales person in the year of their first order
    with that sales person.  ``revenue_share`` is the sales person's whole
    revenue over the year's total of all sales people, rounded half up to
    four places in exact integer arithmetic (NULL when the total is not
    positive).  Rows without a sales person or an order date are left out.
    The year total is a window over the small per-person table, partitioned
    by year.
    """
    orders = (
        Tables(spark, tables_dir)
        .salesorderheader.where(F.col("sales_person_id").isNotNull() & F.col("order_date").isNotNull())
        .select("sales_person_id", F.year("order_date").alias("order_year"), "customer_id", "sales_order_id", "total_due")
    )
    keys = ["sales_person_id", "order_year"]
    yearly = orders.groupBy(*keys).agg(
        F.count_distinct("sales_order_id").alias("number_orders"),
        F.count_distinct("customer_id").alias("number_customers"),
        C.whole_amount(F.sum("total_due")).alias("total_amount"),
    )
    first_years = (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("sales_person_id", "customer_id")
        .agg(F.min("order_year").alias("order_year"))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("new_customers"))
    )
    year_total = F.sum("total_amount").over(Window.partitionBy("order_year")).cast("decimal(38,0)")
    # For a non-negative amount, (20000 * amount + total) div (2 * total) is amount / total rounded half up to
    # four places; ``div`` keeps the division integral, so no intermediate rounding.
    share = F.when(
        F.col("_year_total") > 0,
        F.expr("(CAST(total_amount AS DECIMAL(38,0)) * 20000 + _year_total) div (_year_total * 2)") / F.lit(10000.0),
    )
    return (
        yearly.join(first_years, keys, "left")
        .withColumn("_year_total", year_total)
        .select(
            *keys,
            "number_orders",
            "number_customers",
            F.coalesce("new_customers", F.lit(0)).alias("new_customers"),
            "total_amount",
            share.alias("revenue_share"),
        )
    )
