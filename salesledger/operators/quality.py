"""Data-quality operators: tidied contacts and foreign-key audits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _nullif_empty(c: Column) -> Column:
    return F.when(c != F.lit(""), c)


def stripped(c: str | Column) -> Column:
    """Leading and trailing white space removed; a value left empty becomes NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return _nullif_empty(F.regexp_replace(col, r"^\s+|\s+$", ""))


def email_key(c: str | Column) -> Column:
    """An address trimmed and lower-cased, for matching; NULL when NULL or empty."""
    return F.lower(stripped(c))


def phone_digits(c: str | Column) -> Column:
    """Only the digits 0-9 of a phone number; NULL when it has none."""
    col = F.col(c) if isinstance(c, str) else c
    return _nullif_empty(F.regexp_replace(col, "[^0-9]", ""))


def clean_contacts(contacts: DataFrame) -> DataFrame:
    """Contacts with trimmed names and titles, email keys and digit-only phones."""
    return contacts.select(
        "contact_id",
        stripped("title").alias("title"),
        stripped("first_name").alias("first_name"),
        stripped("last_name").alias("last_name"),
        email_key("email_address").alias("email_key"),
        phone_digits("phone").alias("phone_digits"),
        "modified_date",
    )


def orphan_counts(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """One row: non-NULL child values and those that find no parent key.

    Child rows are first reduced to one row per distinct value with its row
    count, so a value held by a large share of the rows costs one row in
    the anti-join.
    """
    values = (
        child.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("_value"))
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    orphans = values.join(parent.select(F.col(key).alias("_value")), "_value", "left_anti")
    return values.agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("child_rows")).select(
        "child_rows",
        F.coalesce(orphans.select(F.sum("_rows")).scalar(), F.lit(0)).cast("long").alias("orphan_rows"),
    )
