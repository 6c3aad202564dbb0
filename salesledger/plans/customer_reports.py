"""Customer reports: profiles, lapsed and active customers, segments by country."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesledger.functions import columns as C
from salesledger.operators import customers as cu
from salesledger.operators.dimensions import join_splitting_hot_keys
from salesledger.sources import Tables
from salesledger.sources.storage import ensure_checkpoint_dir

HIGH_VALUE_COUNTRIES: tuple[str, ...] = ("Canada", "United States", "Mexico")


def _address(t: Tables) -> DataFrame:
    return cu.current_address(t.customeraddress, t.address, t.stateprovince, t.countryregion)


def profile(t: Tables, customer_type: str | None = "I") -> DataFrame:
    """The wide customer row of ``customer_type`` customers (every type for None)."""
    return cu.customer_profile(
        t.individual,
        t.contact,
        t.customer_account,
        _address(t),
        cu.customer_order_stats(t.salesorderheader),
        customer_type,
    )


def profile_with_status(t: Tables, customer_type: str | None = "I", days: int = 365) -> DataFrame:
    """The profile with Active or Inactive against the data's own as-of date."""
    return cu.activity_status(profile(t, customer_type), cu.activity_cutoff(t.salesorderheader, days))


def profiled_customer_ids(t: Tables, customer_type: str | None = "I") -> DataFrame:
    """Ids of the customers the profile can describe, before any order figures are attached.

    These are the customers of the type with an individual row, a contact and
    a resolvable current address; the streaming status job reports on them.
    """
    accounts = t.customer_account
    if customer_type is not None:
        accounts = accounts.where(F.col("customer_type") == customer_type)
    return (
        t.individual.select("customer_id", "contact_id")
        .join(t.contact.select("contact_id"), "contact_id", "left_semi")
        .join(accounts.select("customer_id"), "customer_id", "left_semi")
        .join(_address(t).select("customer_id"), "customer_id", "left_semi")
        .select("customer_id")
    )


def current_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's current postal address with province and country names."""
    return _address(Tables(spark, tables_dir)).select(
        "customer_id", "address_id", "city", "address_line1", "address_line2", "state", "country"
    )


def customer_order_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifetime order rows, spend and last order date per customer id."""
    return cu.customer_order_stats(Tables(spark, tables_dir).salesorderheader)


def as_of_date(spark: SparkSession, tables_dir: str, days: int = 365) -> DataFrame:
    """The latest order date of the whole order table and the activity cutoff."""
    return cu.as_of_date(Tables(spark, tables_dir).salesorderheader, days)


def contact_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full name and letter salutation of every contact."""
    return cu.contact_names(Tables(spark, tables_dir).contact).select(
        "contact_id", "full_name", "addressing_title"
    )


def split_street_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """House number and street of every address line, cut at the first space."""
    return Tables(spark, tables_dir).address.select(
        "address_id",
        "address_line1",
        C.address_number("address_line1").alias("address_no"),
        C.address_street("address_line1").alias("address_street"),
    )


def customer_overview(spark: SparkSession, tables_dir: str | Tables, customer_type: str = "I") -> DataFrame:
    """Every customer of the type with contact, current address and order figures, top spenders first."""
    return profile(Tables.of(spark, tables_dir), customer_type).orderBy(F.col("total_amount").desc())


def lapsed_customers(
    spark: SparkSession, tables_dir: str | Tables, customer_type: str = "I", days: int = 365
) -> DataFrame:
    """All customers whose last order is more than ``days`` days before the as-of date."""
    t = Tables.of(spark, tables_dir)
    return cu.lapsed_customers(profile(t, customer_type), cu.activity_cutoff(t.salesorderheader, days))


def top_lapsed_customers(spark: SparkSession, tables_dir: str | Tables, days: int = 365, n: int = 200) -> DataFrame:
    """The ``n`` biggest spenders among the lapsed customers; ties go to the lower id."""
    return lapsed_customers(spark, tables_dir, "I", days).orderBy(
        F.col("total_amount").desc(), F.col("customer_id").asc()
    ).limit(n)


def customer_activity(spark: SparkSession, tables_dir: str | Tables, days: int = 365, n: int = 500) -> DataFrame:
    """The ``n`` highest customer ids, each labelled Active or Inactive."""
    return profile_with_status(Tables.of(spark, tables_dir), "I", days).orderBy(F.col("customer_id").desc()).limit(n)


def _high_value(
    spark: SparkSession,
    tables_dir: str | Tables,
    countries: Sequence[str] | None,
    min_spend: float,
    min_orders: int,
    days: int,
) -> DataFrame:
    active = profile_with_status(Tables.of(spark, tables_dir), "I", days).where(
        F.col("customer_status") == cu.STATUS_ACTIVE
    )
    chosen = cu.high_value_segment(active, countries, min_spend, min_orders).drop("customer_status")
    return cu.split_street_address(chosen).orderBy("country", "state", "date_last_order")


def active_high_value_customers(
    spark: SparkSession,
    tables_dir: str | Tables,
    countries: Sequence[str] = HIGH_VALUE_COUNTRIES,
    min_spend: float = 2500,
    min_orders: int = 5,
    days: int = 365,
) -> DataFrame:
    """Active customers in the listed countries who reach the spend or order threshold."""
    return _high_value(spark, tables_dir, countries, min_spend, min_orders, days)


def high_value_customers_any_country(
    spark: SparkSession, tables_dir: str, min_spend: float = 2500, min_orders: int = 5, days: int = 365
) -> DataFrame:
    """Active high-value customers in every country of residence."""
    return _high_value(spark, tables_dir, None, min_spend, min_orders, days)


def country_customer_activity(spark: SparkSession, tables_dir: str, days: int = 365) -> DataFrame:
    """Per country of residence: active and inactive customers and the lifetime spend of each group."""
    rows = profile_with_status(Tables(spark, tables_dir), "I", days)
    active = F.col("customer_status") == cu.STATUS_ACTIVE
    zero = F.lit(0).cast("decimal(38,3)")
    return rows.groupBy("country").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(active, 1)).alias("active_customers"),
        F.count(F.when(~active, 1)).alias("inactive_customers"),
        F.coalesce(F.sum(F.when(active, F.col("total_amount"))), zero).cast("decimal(38,3)").alias("active_amount"),
        F.coalesce(F.sum(F.when(~active, F.col("total_amount"))), zero).cast("decimal(38,3)").alias("inactive_amount"),
    )


def state_lapsed_summary(spark: SparkSession, tables_dir: str, days: int = 365) -> DataFrame:
    """Per country and padded state: lapsed customers and the spend at risk, biggest first."""
    return (
        lapsed_customers(spark, tables_dir, "I", days)
        .groupBy("country", "state")
        .agg(
            F.count(F.lit(1)).alias("lapsed_customers"),
            F.sum("total_amount").cast("decimal(38,3)").alias("lapsed_amount"),
            F.max("total_amount").cast("decimal(38,3)").alias("largest_amount"),
        )
        .orderBy(F.col("lapsed_amount").desc(), "country", "state")
    )


def top_customers_per_country(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` biggest spenders of each country of residence, ties to the lower id."""
    w = Window.partitionBy("country").orderBy(F.col("total_amount").desc(), F.col("customer_id").asc())
    return (
        profile(Tables(spark, tables_dir), "I")
        .withColumn("customer_rank", F.row_number().over(w))
        .where(F.col("customer_rank") <= k)
        .select("country", "customer_rank", "customer_id", "full_name", "number_orders", "total_amount")
    )


def customer_spend_deciles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend decile of every customer within their country, 1 holding the biggest spenders.

    A country is ranked in ranges of spend, so no task sorts a whole country:
    a customer's position is that within the range plus the customers of the
    ranges above it.
    """
    ensure_checkpoint_dir(spark)
    spend = F.col("total_amount").cast("double")
    people = profile(Tables(spark, tables_dir), "I").select("customer_id", "country", "total_amount").checkpoint()
    cuts = people.groupBy("country").agg(F.percentile_approx(spend, [i / 50 for i in range(1, 50)], 1000).alias("_cuts"))
    above = F.size(F.filter("_cuts", lambda cut: cut > spend))
    ranged = people.join(cuts, "country").withColumn("_range", above).drop("_cuts")
    before = Window.partitionBy("country").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("country", "_range").agg(F.count(F.lit(1)).alias("_n")).select(
        "country",
        "_range",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
        F.sum("_n").over(Window.partitionBy("country")).alias("_all"),
    )
    within = Window.partitionBy("country", "_range").orderBy(F.col("total_amount").desc(), F.col("customer_id").asc())
    placed = ranged.withColumn("_row", F.row_number().over(within)).join(starts, ["country", "_range"])
    # As ntile: the first deciles take one more where the customers don't divide by ten.
    place, size, longer = F.col("_before") + F.col("_row") - 1, F.floor(F.col("_all") / 10), F.col("_all") % 10
    decile = F.when(place < longer * (size + 1), F.floor(place / (size + 1))).otherwise(
        longer + F.floor((place - longer * (size + 1)) / F.greatest(size, F.lit(1)))
    )
    return placed.select("customer_id", "country", "total_amount", (decile + 1).cast("int").alias("decile"))


def customers_without_orders(spark: SparkSession, tables_dir: str, customer_type: str = "I") -> DataFrame:
    """Customers with full contact and address details who never placed an order."""
    t = Tables(spark, tables_dir)
    accounts = t.customer_account.where(F.col("customer_type") == customer_type).select("customer_id")
    people = t.individual.select("customer_id", "contact_id").join(
        cu.contact_names(t.contact).select("contact_id", "full_name", "email_address"), "contact_id"
    )
    buyers = t.salesorderheader.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    return (
        people.join(accounts, "customer_id")
        .join(_address(t).select("customer_id", "country"), "customer_id")
        .join(buyers, "customer_id", "left_anti")
        .select("customer_id", "full_name", "email_address", "country")
    )


def cross_border_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with order rows booked in a territory of another country than their home."""
    t = Tables(spark, tables_dir)
    home = profiled_customer_ids(t).join(
        _address(t).select("customer_id", F.col("country_region_code").alias("home_country_code")),
        "customer_id",
    )
    territories = (
        t.salesterritory.select("territory_id", F.col("country_region_code").alias("order_country"))
    )
    # Reduce the order rows to one per customer and territory country before
    # the join, so a customer with a huge share of all rows costs one row here.
    booked = (
        t.salesorderheader.select("customer_id", "territory_id", "total_due")
        .join(territories, "territory_id")
        .groupBy("customer_id", "order_country")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("total_due").alias("amount"))
    )
    abroad = booked.join(home, "customer_id").where(F.col("order_country") != F.col("home_country_code"))
    return abroad.groupBy("customer_id", "home_country_code").agg(
        F.sum("rows").alias("order_rows_abroad"),
        F.sum("amount").cast("decimal(38,4)").alias("amount_abroad"),
        F.count(F.lit(1)).alias("countries_abroad"),
    )


def customer_address_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's addresses as a dated history with validity intervals and a current flag."""
    t = Tables(spark, tables_dir)
    links = t.customeraddress.select("customer_id", "address_id").distinct()
    dated = links.join(t.address.select("address_id", F.col("modified_date").alias("valid_from")), "address_id")
    w = Window.partitionBy("customer_id").orderBy("valid_from", "address_id")
    nxt = F.lead("valid_from").over(w)
    return dated.select(
        "customer_id",
        "address_id",
        "valid_from",
        nxt.alias("valid_to"),
        F.lead("address_id").over(w).isNull().alias("is_current"),
    )


def unresolved_customer_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer-address links that cannot be placed in a known province and country."""
    t = Tables(spark, tables_dir)
    links = t.customeraddress.select("customer_id", "address_id").distinct()
    provinces = (
        t.stateprovince.select("state_province_id", "country_region_code", F.lit(True).alias("_province"))
    )
    countries = t.countryregion.select("country_region_code", F.lit(True).alias("_country"))
    placed = (
        links.join(
            t.address.select("address_id", "state_province_id", F.lit(True).alias("_address")), "address_id", "left"
        )
        .join(provinces, "state_province_id", "left")
        .join(countries, "country_region_code", "left")
    )
    reason = (
        F.when(F.col("_address").isNull(), F.lit("missing_address"))
        .when(F.col("_province").isNull(), F.lit("missing_province"))
        .when(F.col("_country").isNull(), F.lit("missing_country"))
    )
    failed = placed.withColumn("reason", reason).where(F.col("reason").isNotNull())
    resolved = _address(t).select("customer_id", F.lit(True).alias("_current"))
    return failed.join(resolved, "customer_id", "left").select(
        "customer_id",
        "address_id",
        "reason",
        F.coalesce("_current", F.lit(False)).alias("has_current_address"),
    )


def province_tax_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provinces without any sales tax rate and how many customers currently live there."""
    from salesledger.operators.tax import province_max_tax

    t = Tables(spark, tables_dir)
    gaps = province_max_tax(t.salestaxrate, t.stateprovince).where(F.col("max_tax_rate").isNull())
    residents = _address(t).groupBy("state_province_id").agg(F.count(F.lit(1)).alias("resident_customers"))
    return (
        gaps.select("state_province_id")
        .join(t.stateprovince.select("state_province_id", "country_region_code", "name"), "state_province_id")
        .join(residents, "state_province_id", "left")
        .select(
            "state_province_id",
            "country_region_code",
            "name",
            F.coalesce("resident_customers", F.lit(0)).cast("long").alias("resident_customers"),
        )
    )


def approx_customer_spend_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of lifetime spend per country of residence."""
    from salesledger.operators.sketches import spend_quantiles

    return spend_quantiles(profile(Tables(spark, tables_dir), "I"))


def _status_spans(spark: SparkSession, t: Tables, days: int, customer_type: str) -> tuple[DataFrame, DataFrame]:
    """Each profiled customer's order months with the month their status lapses, and the monthly as-of dates.

    Returns ``(spans, as_of)``.  ``spans`` has one row per customer and order
    month: ``customer_id``, ``month``, ``next_order_month``, ``is_first`` and
    ``lapsed_at``, the first month after this one in which the customer is
    Inactive before ordering again (NULL when they order again first, or have
    not lapsed yet).  ``as_of`` has one row per order month with its as-of date.
    Months are integer ``yyyyMM`` keys.
    """
    dated = t.salesorderheader.where(F.col("order_date").isNotNull()).select(
        "customer_id", "order_date", C.month_key("order_date").alias("month")
    )
    # One row per calendar month with orders, used six times below: computed
    # once and kept in the session's checkpoint folder rather than rescanned.
    ensure_checkpoint_dir(spark)
    months = dated.groupBy("month").agg(F.max("order_date").alias("month_max")).checkpoint()
    upto = months.select(F.col("month").alias("at"))
    as_of = (
        upto.join(F.broadcast(months), F.col("month") <= F.col("at"))
        .groupBy("at")
        .agg(F.max("month_max").alias("as_of"))
        .select(F.col("at").alias("month"), "as_of")
    )

    def first_day(key):
        return F.make_date((key / 100).cast("int"), (key % 100).cast("int"), F.lit(1))

    horizon = days // 28 + 2
    calendar = (
        months.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
        .select(
            F.explode(
                F.sequence(
                    first_day(F.col("lo")), F.add_months(first_day(F.col("hi")), horizon), F.expr("INTERVAL 1 MONTH")
                )
            ).alias("day")
        )
        .select(C.month_key("day").alias("k"))
    )
    following = F.broadcast(months.select(F.col("month").alias("later")))
    lookup = (
        calendar.join(following, F.col("later") > F.col("k"), "left")
        .groupBy("k")
        .agg(F.min("later").alias("next_month"))
        .join(F.broadcast(as_of).withColumnRenamed("month", "k"), "k", "left")
    )

    members = profiled_customer_ids(t, customer_type)
    per_month = (
        dated.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "month")
        .agg(F.max("order_date").alias("last_in_month"))
        .join(members, "customer_id", "left_semi")
        # These rows are short and compress well, so adaptive execution would put too many into one task to sort.
        .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "customer_id")
    )
    w = Window.partitionBy("customer_id").orderBy("month")
    expiry = F.col("last_in_month") + F.make_dt_interval(F.lit(days))
    spans = per_month.select(
        "customer_id",
        "month",
        F.lead("month").over(w).alias("next_order_month"),
        F.lag("month").over(w).isNull().alias("is_first"),
        expiry.alias("expiry"),
        C.month_key(expiry).alias("k"),
    ).join(F.broadcast(lookup), "k", "left")
    lapse = F.when(F.col("as_of").isNotNull() & (F.col("expiry") < F.col("as_of")), F.col("k")).otherwise(
        F.col("next_month")
    )
    lapsed_at = F.when(
        lapse.isNotNull() & (F.col("next_order_month").isNull() | (lapse < F.col("next_order_month"))), lapse
    )
    return spans.select(
        "customer_id", "month", "next_order_month", "is_first", lapsed_at.alias("lapsed_at")
    ), as_of


def activity_status_transitions_monthly(
    spark: SparkSession, tables_dir: str, days: int = 365, customer_type: str = "I"
) -> DataFrame:
    """Per order month: known, active and inactive customers, and who is new, lapsed or reactivated.

    Each calendar month with dated orders is a snapshot whose as-of date is
    the latest order date up to the month's end (over every order row, as in
    the other reports).  A profiled customer is known from their first dated
    order; they are Active while their last order lies on or after the as-of
    date minus ``days`` days.  The month a customer lapses, becomes new or
    comes back is the event; the snapshot counts are running sums of events.

    No customer-by-month grid is built.  Each (customer, order month) row
    knows when it lapses: the first month whose as-of date passes its last
    order plus ``days``, found by an equi-join on the calendar month of that
    instant with a per-calendar-month lookup.  That lookup, like every other
    month-level table here, has one row per calendar month between the first
    and last order date (plus the lapse horizon), a bound set by the date
    span and not by the number of rows, so it is broadcast.
    """
    spans, as_of = _status_spans(spark, Tables(spark, tables_dir), days, customer_type)
    lapsed_at = F.col("lapsed_at")
    events = spans.select(
        F.inline(
            F.array(
                F.struct(F.when(F.col("is_first"), F.col("month")).alias("at"), F.lit("new").alias("kind")),
                F.struct(lapsed_at.alias("at"), F.lit("lapsed").alias("kind")),
                F.struct(
                    F.when(lapsed_at.isNotNull(), F.col("next_order_month")).alias("at"),
                    F.lit("reactivated").alias("kind"),
                ),
            )
        )
    ).where(F.col("at").isNotNull())
    kinds = ("new", "lapsed", "reactivated")
    deltas = events.groupBy("at").agg(
        *[F.count_if(F.col("kind") == kind).alias(kind) for kind in kinds]
    )
    totals = (
        as_of.join(F.broadcast(deltas), F.col("at") <= F.col("month"), "left")
        .groupBy("month", "as_of")
        .agg(
            *[F.coalesce(F.sum(F.when(F.col("at") == F.col("month"), F.col(k))), F.lit(0)).alias(k) for k in kinds],
            F.coalesce(F.sum("new"), F.lit(0)).alias("known_customers"),
            F.coalesce(F.sum(F.col("new") + F.col("reactivated") - F.col("lapsed")), F.lit(0)).alias("active_customers"),
        )
    )
    return totals.select(
        C.month_key_label("month").alias("order_month"),
        F.col("as_of").alias("as_of_date"),
        "known_customers",
        "active_customers",
        (F.col("known_customers") - F.col("active_customers")).alias("inactive_customers"),
        F.col("new").alias("new_customers"),
        F.col("lapsed").alias("lapsed_customers"),
        F.col("reactivated").alias("reactivated_customers"),
    ).orderBy("order_month")


def customer_status_history(
    spark: SparkSession, tables_dir: str, days: int = 365, customer_type: str = "I"
) -> DataFrame:
    """Each profiled customer's Active and Inactive periods as the monthly as-of date moves.

    Uses the same monthly snapshots as the status transitions: one row per
    period with its status, first month and the month the next period starts
    (NULL for the current one).  A period of activity runs from a first order
    or a comeback to the first month the customer lapses after it; a period of
    inactivity runs from that lapse to the next order month.  Windows are per
    customer over their order months, at most one row per month of the span.
    """
    spans, _ = _status_spans(spark, Tables(spark, tables_dir), days, customer_type)
    w = Window.partitionBy("customer_id").orderBy("month")
    ahead = w.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    marked = spans.select(
        "customer_id",
        "month",
        "next_order_month",
        "lapsed_at",
        (F.col("is_first") | F.lag("lapsed_at").over(w).isNotNull()).alias("_starts"),
        F.first("lapsed_at", ignorenulls=True).over(ahead).alias("_active_until"),
    )
    active = marked.where("_starts").select(
        "customer_id",
        F.lit(cu.STATUS_ACTIVE).alias("customer_status"),
        F.col("month").alias("_from"),
        F.col("_active_until").alias("_to"),
    )
    inactive = marked.where(F.col("lapsed_at").isNotNull()).select(
        "customer_id",
        F.lit(cu.STATUS_INACTIVE).alias("customer_status"),
        F.col("lapsed_at").alias("_from"),
        F.col("next_order_month").alias("_to"),
    )
    return active.unionByName(inactive).select(
        "customer_id",
        "customer_status",
        C.month_key_label("_from").alias("valid_from_month"),
        C.month_key_label("_to").alias("valid_to_month"),
        F.col("_to").isNull().alias("is_current"),
    )


def monthly_sales_by_residence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, customers and revenue per order month and the customer's current country and state.

    The regional reports place an order by its sales territory; this one
    places it where the customer lives now, over every customer type.  Rows
    of customers without a resolvable current address drop out.  Order rows
    meet the one-row-per-customer address table through a join that splits
    off customers holding a large share of the rows, so the busiest customer
    never lands whole in one task.
    """
    t = Tables(spark, tables_dir)
    homes = _address(t).select("customer_id", "country_region_code", "country", "state")
    orders = t.salesorderheader.where(F.col("customer_id").isNotNull()).select(
        C.month_key("order_date").alias("_month"), "customer_id", "sales_order_id", "total_due"
    )
    keys = ("country_region_code", "country", "state")
    rolled = (
        join_splitting_hot_keys(orders, homes, "customer_id")
        .groupBy("_month", *keys)
        .agg(
            F.count_distinct("sales_order_id").alias("number_orders"),
            F.count_distinct("customer_id").alias("number_customers"),
            C.whole_amount(F.sum("total_due")).alias("total_amount"),
        )
    )
    return rolled.select(
        C.month_key_label("_month").alias("order_month"), *keys, "number_orders", "number_customers", "total_amount"
    )


def reorder_intervals(
    spark: SparkSession, tables_dir: str, days: int = 365, customer_type: str = "I"
) -> DataFrame:
    """Per profiled customer: order days, and the median and longest gap in days between them.

    Gaps are whole calendar days between consecutive distinct order days, so
    several orders on one day count once and a customer with a single order
    day has no gap (NULL median and maximum).  ``gaps_over_window`` counts the
    gaps longer than ``days``, the times the customer would have lapsed and
    come back.  Order rows are reduced to distinct (customer, day) pairs
    before the window, so even the busiest customer holds at most one row per
    day of the data's date span.
    """
    t = Tables(spark, tables_dir)
    order_days = (
        t.salesorderheader.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_id", F.to_date("order_date").alias("day"))
        .distinct()
        .join(profiled_customer_ids(t, customer_type), "customer_id", "left_semi")
    )
    w = Window.partitionBy("customer_id").orderBy("day")
    gaps = order_days.select("customer_id", "day", F.datediff("day", F.lag("day").over(w)).alias("gap"))
    return gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_days"),
        F.min("day").alias("first_order_day"),
        F.max("day").alias("last_order_day"),
        F.median("gap").alias("median_gap_days"),
        F.max("gap").alias("max_gap_days"),
        F.count_if(F.col("gap") > days).alias("gaps_over_window"),
    )
