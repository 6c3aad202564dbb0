"""One record per person from contacts that may repeat them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesledger.operators.customers import customer_order_stats
from salesledger.operators.quality import clean_contacts

DETAILS = ("first_name", "last_name", "email_key", "phone_digits")


def person_map(contacts: DataFrame, clusters: DataFrame) -> DataFrame:
    """``contact_id`` and ``person_id``, the smallest contact id of the same person, for every contact.

    ``clusters`` has ``contact_id`` and ``cluster_id``; a contact outside of them is a person of its own.
    """
    return contacts.select("contact_id").join(clusters.select("contact_id", "cluster_id"), "contact_id", "left").select(
        "contact_id", F.coalesce("cluster_id", "contact_id").alias("person_id")
    )


def person_records(contacts: DataFrame, people: DataFrame, individuals: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per person: the newest known value of each detail, and the orders of all their accounts.

    Each detail is taken on its own from the contact modified last among those that have it
    (the highest id on equal dates).  Orders count as in :func:`customer_order_stats`.
    """
    newest = F.struct("modified_date", "contact_id")
    details = (
        clean_contacts(contacts)
        .join(people, "contact_id")
        .groupBy("person_id")
        .agg(
            *[F.max_by(c, F.when(F.col(c).isNotNull(), newest)).alias(c) for c in DETAILS],
            F.count(F.lit(1)).alias("contacts"),
        )
    )
    # Order figures come with one row per customer, however many orders a customer has.
    accounts = individuals.select("customer_id", "contact_id").join(people, "contact_id")
    totals = (
        accounts.join(customer_order_stats(orders), "customer_id", "left")
        .groupBy("person_id")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.sum("number_orders").alias("number_orders"),
            F.sum("total_amount").alias("total_amount"),
            F.max("date_last_order").alias("date_last_order"),
        )
    )
    return details.join(totals, "person_id", "left").select(
        "person_id",
        *DETAILS,
        "contacts",
        F.coalesce("customers", F.lit(0)).alias("customers"),
        F.coalesce("number_orders", F.lit(0)).alias("number_orders"),
        F.coalesce("total_amount", F.lit(0)).cast("decimal(38,3)").alias("total_amount"),
        "date_last_order",
    )
