"""Record linkage: duplicate contacts and households sharing an address."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesledger.operators import graph as gr
from salesledger.operators.quality import email_key
from salesledger.sources import Tables


def contact_link_keys(contacts: DataFrame) -> DataFrame:
    """(contact_id, key) pairs: the normalised email, and phone together with last name.

    Keys are structs, so values are compared exactly and never confused by
    a separator inside them.
    """
    by_email = contacts.select(
        "contact_id",
        F.struct(F.lit("email").alias("kind"), email_key("email_address").alias("a"), F.lit(None).cast("string").alias("b")).alias("key"),
    ).where(F.col("key.a").isNotNull())
    by_phone = contacts.where(F.col("phone").isNotNull() & F.col("last_name").isNotNull()).select(
        "contact_id",
        F.struct(F.lit("phone").alias("kind"), F.col("phone").alias("a"), F.col("last_name").alias("b")).alias("key"),
    )
    return by_email.unionByName(by_phone)


def contact_duplicate_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contacts that belong to the same person, linked transitively by email or by phone and surname."""
    links = gr.shared_key_memberships(contact_link_keys(Tables(spark, tables_dir).contact), "contact_id", "key")
    return gr.group_sizes(gr.connected_labels(links), "contact_id", "cluster_id", "cluster_size")


def address_key(addresses: DataFrame) -> DataFrame:
    """(address_id, key): line 1 trimmed, inner space runs collapsed and lower-cased, with postcode and province."""
    line = F.lower(F.regexp_replace(F.trim(F.col("address_line1")), " +", " "))
    return addresses.where(F.col("state_province_id").isNotNull()).select(
        "address_id",
        F.struct(line.alias("line"), F.col("postal_code").alias("postal_code"), F.col("state_province_id").alias("province")).alias("key"),
    )


def household_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers sharing any postal address, grouped transitively across all their addresses."""
    t = Tables(spark, tables_dir)
    memberships = t.customeraddress.select("customer_id", "address_id").join(address_key(t.address), "address_id")
    links = gr.shared_key_memberships(memberships, "customer_id", "key")
    return gr.group_sizes(gr.connected_labels(links), "customer_id", "household_id", "household_size")
