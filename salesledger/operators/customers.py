"""Customer operators: current address, order figures, names, profile and segments.

Each function takes and returns lazy DataFrames.  Joins between the growing
customer tables are shuffle joins on their keys; Spark broadcasts the small geography
tables by their size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesledger.functions import columns as C

PROFILE_COLUMNS: tuple[str, ...] = (
    "customer_id",
    "first_name",
    "last_name",
    "full_name",
    "addressing_title",
    "email_address",
    "phone",
    "account_number",
    "customer_type",
    "city",
    "address_line1",
    "address_line2",
    "state",
    "country",
    "number_orders",
    "total_amount",
    "date_last_order",
)

STATUS_ACTIVE = "Active"
STATUS_INACTIVE = "Inactive"


def province_geography(provinces: DataFrame, countries: DataFrame) -> DataFrame:
    """Provinces with their country's name; provinces of unknown countries drop out."""
    return provinces.select("state_province_id", "country_region_code", F.col("name").alias("province_name")).join(
        countries.select("country_region_code", F.col("name").alias("country_name")),
        "country_region_code",
    )


def resolved_address_links(
    links: DataFrame, addresses: DataFrame, provinces: DataFrame, countries: DataFrame
) -> DataFrame:
    """Customer-address links whose address, province and country all exist.

    Geography is joined before any ranking, so an address in an unknown
    province can never become a customer's current one.
    """
    geo = province_geography(provinces, countries)
    return (
        links.select("customer_id", "address_id")
        .join(
            addresses.select(
                "address_id",
                "address_line1",
                "address_line2",
                "city",
                "state_province_id",
                F.col("modified_date").alias("address_modified_date"),
            ),
            "address_id",
        )
        .join(geo, "state_province_id")
    )


def current_address(
    links: DataFrame,
    addresses: DataFrame,
    provinces: DataFrame,
    countries: DataFrame,
    state_width: int = 20,
) -> DataFrame:
    """One row per customer: the resolvable address modified last.

    On equal modification dates the higher address id wins; repeated link
    rows change nothing.  A NULL second line becomes ``''`` and the province
    name is padded or cut to ``state_width`` characters.  The top-1-per-key
    window lets Spark keep only each customer's best row before the shuffle.
    """
    ranked = resolved_address_links(links, addresses, provinces, countries).withColumn(
        "_rank",
        F.row_number().over(
            Window.partitionBy("customer_id").orderBy(
                F.col("address_modified_date").desc(), F.col("address_id").desc()
            )
        ),
    )
    return ranked.where(F.col("_rank") == 1).select(
        "customer_id",
        "address_id",
        "city",
        "address_line1",
        F.coalesce("address_line2", F.lit("")).alias("address_line2"),
        C.padded("province_name", state_width).alias("state"),
        F.col("country_name").alias("country"),
        "country_region_code",
        "state_province_id",
    )


def customer_order_stats(orders: DataFrame, scale: int = 3) -> DataFrame:
    """Lifetime order rows, spend and last order date per customer id.

    Every row counts, repeats and revisions included; NULL customer ids form
    one group.  Spend is the exact decimal sum rounded half away from zero.
    Partial aggregation keeps a very busy customer from landing whole in one task.
    """
    return orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("number_orders"),
        F.round(F.sum("total_due"), scale).cast(f"decimal(38,{scale})").alias("total_amount"),
        F.max("order_date").alias("date_last_order"),
    )


def as_of_date(orders: DataFrame, days: int = 365) -> DataFrame:
    """One row: the latest order date over all rows, and that date minus ``days`` days."""
    return orders.agg(F.max("order_date").alias("as_of")).select(
        "as_of", C.days_before("as_of", days).alias("cutoff")
    )


def activity_cutoff(orders: DataFrame, days: int = 365) -> Column:
    """The activity cutoff as a scalar subquery column, evaluated once per query.

    Attaching it this way needs no join: Spark runs the one-row aggregate
    first and uses its value as a constant in the outer plan.
    """
    return C.days_before(orders.select(F.max("order_date")).scalar(), days)


def contact_names(contacts: DataFrame, fallback: str = "Dear") -> DataFrame:
    """Adds ``full_name`` and ``addressing_title`` to each contact row."""
    return contacts.withColumns(
        {
            "full_name": C.full_name("first_name", "last_name"),
            "addressing_title": C.salutation("title", "last_name", fallback),
        }
    )


def customer_profile(
    individuals: DataFrame,
    contacts: DataFrame,
    accounts: DataFrame,
    addresses: DataFrame,
    order_stats: DataFrame,
    customer_type: str | None = "I",
) -> DataFrame:
    """The wide customer row: contact, account, current address and order figures.

    All joins are inner, so a customer lacking any part is absent.  With
    ``customer_type=None`` every type is kept.  Contacts are joined first (on
    contact id); the remaining joins share the customer id key, so Spark
    reuses one partitioning for them.
    """
    if customer_type is not None:
        accounts = accounts.where(F.col("customer_type") == customer_type)
    people = individuals.select("customer_id", "contact_id").join(
        contact_names(
            contacts.select("contact_id", "title", "first_name", "last_name", "email_address", "phone")
        ),
        "contact_id",
    )
    return (
        people.join(accounts.select("customer_id", "account_number", "customer_type"), "customer_id")
        .join(addresses, "customer_id")
        .join(order_stats, "customer_id")
        .select(*PROFILE_COLUMNS)
    )


def lapsed_customers(profile: DataFrame, cutoff: Column) -> DataFrame:
    """Rows whose last order is strictly before ``cutoff``; a NULL date is dropped."""
    return profile.where(F.col("date_last_order") < cutoff)


def activity_status(profile: DataFrame, cutoff: Column) -> DataFrame:
    """Adds ``customer_status``: Active on or after ``cutoff``, otherwise (NULL included) Inactive."""
    return profile.withColumn(
        "customer_status",
        F.when(F.col("date_last_order") >= cutoff, F.lit(STATUS_ACTIVE)).otherwise(F.lit(STATUS_INACTIVE)),
    )


def high_value_segment(
    profile: DataFrame,
    countries: Sequence[str] | None = ("Canada", "United States", "Mexico"),
    min_spend: float = 2500,
    min_orders: int = 5,
) -> DataFrame:
    """Rows in the listed countries that reach the spend or the order threshold.

    Both thresholds are inclusive and the spend is the already rounded total.
    ``countries=None`` keeps every country.
    """
    value = (F.col("total_amount") >= F.lit(min_spend)) | (F.col("number_orders") >= F.lit(min_orders))
    if countries is not None:
        value = F.col("country").isin(*countries) & value
    return profile.where(value)


def split_street_address(df: DataFrame, column: str = "address_line1") -> DataFrame:
    """Replaces ``column`` in place by ``address_no`` and ``address_street``.

    The line is cut at its first space character; digits are not looked for
    and a line without a space appears whole in both parts.
    """
    out = []
    for name in df.columns:
        if name == column:
            out += [C.address_number(column).alias("address_no"), C.address_street(column).alias("address_street")]
        else:
            out.append(F.col(name))
    return df.select(*out)
