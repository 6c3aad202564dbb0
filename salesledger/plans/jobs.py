"""Jobs that write tables: loads with validation, the profile table, tidied contacts, all reports.

Outputs go under :func:`salesledger.sources.storage.output_root` unless an
``output_dir`` is given.  Each job replaces its own output folders on a rerun
(never appends to them) and returns a DataFrame read back from what it wrote.
"""

from __future__ import annotations

import secrets
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from salesledger.functions.columns import days_before
from salesledger.operators import baskets, lines, people, retention, surveys
from salesledger.operators import orders as od
from salesledger.operators import quality as qa
from salesledger.operators.customers import activity_cutoff
from salesledger.operators.snapshots import lapse_snapshots
from salesledger.plans import customer_reports as cr
from salesledger.plans import linkage
from salesledger.plans import sales_reports as sr
from salesledger.sources import SCHEMAS, Tables, read_table
from salesledger.sources.schemas import ORDER_COLUMNS, REFERENCE_TABLE_NAMES
from salesledger.sources.storage import ensure_checkpoint_dir, output_path
from salesledger.sources.versions import append_versions, start_generation, stored_versions

ORDERS_TABLE = "sales_orders"
QUARANTINE_TABLE = "sales_orders_quarantine"


def _overwrite(df: DataFrame, path: str, *partition_by: str) -> None:
    # Static: partitions that the new table doesn't have must go, whatever the session's mode is.
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def load_sales_orders(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Validate the raw order rows; write valid ones by order month and quarantine the rest.

    Valid rows keep every stored value, repeats and revisions included, plus
    ``order_month``.  Invalid rows go to the quarantine with the first rule
    they break.  Returns the written orders table.
    """
    orders = read_table(spark, tables_dir, "salesorderheader")
    target = output_path(spark, ORDERS_TABLE, output_dir)
    # Rebalancing on the month before the partitioned write gives few files
    # per month, while adaptive execution still splits a very large month.
    valid = od.valid_orders(orders).hint("rebalance", "order_month")
    _overwrite(valid, target, "order_month")
    _overwrite(od.invalid_orders(orders), output_path(spark, QUARANTINE_TABLE, output_dir))
    schema = StructType(SCHEMAS["salesorderheader"].fields + [StructField("order_month", StringType())])
    return spark.read.schema(schema).parquet(target)


def invalid_sales_orders(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the quarantine of order rows failing validation, with the first rule broken, and return it."""
    target = output_path(spark, QUARANTINE_TABLE, output_dir)
    _overwrite(od.invalid_orders(read_table(spark, tables_dir, "salesorderheader")), target)
    return spark.read.parquet(target)


def load_reference_tables(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the nine customer and geography tables without exact repeated rows.

    Each table is read with its declared schema (a mismatch fails the job)
    and written unchanged apart from dropping rows equal in every column to
    an earlier one.  Returns rows read and written per table.
    """
    counts = []
    for name in REFERENCE_TABLE_NAMES:
        raw = read_table(spark, tables_dir, name)
        target = output_path(spark, name, output_dir)
        _overwrite(raw.distinct(), target)
        written = spark.read.schema(SCHEMAS[name]).parquet(target)
        counts.append(
            raw.agg(F.count(F.lit(1)).alias("rows_read")).select(
                F.lit(name).alias("table_name"),
                "rows_read",
                written.select(F.count(F.lit(1))).scalar().alias("rows_written"),
            )
        )
    result = counts[0]
    for part in counts[1:]:
        result = result.unionByName(part)
    return result


def customer_profile_table(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, days: int = 365
) -> DataFrame:
    """Write the wide profile of every customer type, with activity status, keyed by customer id.

    The table is clustered by customer id, so point lookups and joins on
    the key read few files.  A rerun replaces it with identical content.
    """
    t = Tables(spark, tables_dir)
    target = output_path(spark, "customer_profile", output_dir)
    profile = cr.profile_with_status(t, customer_type=None, days=days)
    _overwrite(profile.repartitionByRange("customer_id").sortWithinPartitions("customer_id"), target)
    return spark.read.parquet(target)


def clean_contacts(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the tidied contact table beside the raw one and return it."""
    target = output_path(spark, "clean_contacts", output_dir)
    _overwrite(qa.clean_contacts(Tables(spark, tables_dir).contact), target)
    return spark.read.parquet(target)


def sales_line_fact(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write every order line with its order, product and cost as of the order date, by order month.

    Lines whose order or product is unknown go to a quarantine with the reason, so the two
    tables together have as many rows as the input.  Returns the written fact table.
    """
    t = Tables(spark, tables_dir)
    fact = lines.sales_lines(t.salesorderdetail, t.salesorderheader, t.product, t.productcosthistory)
    target = output_path(spark, "sales_line_fact", output_dir)
    _overwrite(fact.hint("rebalance", "order_month"), target, "order_month")
    unmatched = lines.unmatched_lines(t.salesorderdetail, t.salesorderheader, t.product)
    _overwrite(unmatched, output_path(spark, "sales_line_quarantine", output_dir))
    return spark.read.schema(fact.schema).parquet(target).select(*fact.columns)


def customer_survey_table(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the survey answers as a typed table keyed by customer id, and unreadable surveys to a quarantine."""
    individuals = Tables(spark, tables_dir).individual
    target = output_path(spark, "customer_survey", output_dir)
    _overwrite(surveys.survey_answers(individuals).repartitionByRange("customer_id").sortWithinPartitions("customer_id"), target)
    _overwrite(surveys.unreadable_surveys(individuals), output_path(spark, "customer_survey_quarantine", output_dir))
    return spark.read.parquet(target)


def person_master(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write one master record per person, and a map from every contact to its person."""
    t = Tables(spark, tables_dir)
    mapped = output_path(spark, "person_map", output_dir)
    _overwrite(people.person_map(t.contact, linkage.contact_duplicate_clusters(spark, tables_dir)), mapped)
    target = output_path(spark, "person_master", output_dir)
    _overwrite(people.person_records(t.contact, spark.read.parquet(mapped), t.individual, t.salesorderheader), target)
    return spark.read.parquet(target)


def product_recommendations(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, k: int = 10, test_days: int = 184
) -> DataFrame:
    """Write ``k`` products not bought yet for every customer with a purchase, and how good such lists are.

    The quality report repeats the job on the orders up to ``test_days`` before the last one
    and gives the share of customers who then bought a recommended product, beside the share
    that a list of best sellers reaches.  Returns the recommendations.
    """
    t = Tables(spark, tables_dir)
    ensure_checkpoint_dir(spark)

    def bought(orders: DataFrame) -> DataFrame:
        return baskets.purchases(t.salesorderdetail, orders, t.product).checkpoint()

    target = output_path(spark, "product_recommendations", output_dir)
    everything = bought(t.salesorderheader)
    _overwrite(baskets.recommendations(everything, baskets.similar_products(everything), k), target)
    split = t.salesorderheader.select(days_before(F.max("order_date"), test_days)).scalar()
    before, later = (bought(t.salesorderheader.where(x)) for x in (F.col("order_date") < split, F.col("order_date") >= split))
    lists = {"recommendations": baskets.similar_products(before), "best_sellers": None}
    hits = [
        baskets.recommendation_hits(baskets.recommendations(before, similar, k), before, later).select(F.lit(name).alias("list"), "*")
        for name, similar in lists.items()
    ]
    _overwrite(hits[0].unionByName(hits[1]), output_path(spark, "product_recommendation_quality", output_dir))
    return spark.read.parquet(target)


def lapse_training_table(spark: SparkSession, tables_dir: str, output_dir: str | None = None, days: int = 365) -> DataFrame:
    """Write what was known of each active customer at every month start, and who then lapsed, by month."""
    orders = Tables(spark, tables_dir).salesorderheader
    target = output_path(spark, "lapse_training", output_dir)
    table = lapse_snapshots(orders, activity_cutoff(orders, days), days)
    _overwrite(table.hint("rebalance", "snapshot_month"), target, "snapshot_month")
    return spark.read.schema(table.schema).parquet(target).select(*table.columns)


def purge_expired_personal_data(spark: SparkSession, tables_dir: str, output_dir: str | None = None, days: int = 1095) -> DataFrame:
    """Write the personal tables without the records of customers who last ordered over ``days`` days ago.

    Contacts and addresses go only when expired customers alone use them.  The input stays as it
    is, and each table is replaced as a whole, so a rerun after a stop leaves all four complete.
    Returns how many rows were removed for each record.
    """
    t = Tables(spark, tables_dir)
    ensure_checkpoint_dir(spark)
    cutoff = t.salesorderheader.select(days_before(F.max("order_date"), days)).scalar()
    expired = retention.expired_customers(t.salesorderheader, cutoff).checkpoint()
    removed = {
        "individual": expired,
        "customeraddress": expired,
        "contact": retention.only_used_by(t.individual, expired, "contact_id"),
        "address": retention.only_used_by(t.customeraddress, expired, "address_id"),
    }
    counts = []
    for name, keys in removed.items():
        key = keys.columns[0]
        _overwrite(t.table(name).join(keys, key, "left_anti").select(*t.table(name).columns), output_path(spark, f"retained/{name}", output_dir))
        rows = t.table(name).join(keys, key, "left_semi").groupBy(F.col(key).alias("record_id")).agg(F.count(F.lit(1)).alias("removed_rows"))
        counts.append(rows.select(F.lit(name).alias("table_name"), "record_id", "removed_rows"))
    return reduce(DataFrame.unionByName, counts)


SECRET_SETTING = "spark.salesledger.extract.secret"


def shareable_customer_extract(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, k: int = 10, secret: str | None = None
) -> DataFrame:
    """Write traits of customers that at least ``k`` of them share, under keys that only a secret explains.

    The secret is the argument, the session setting ``spark.salesledger.extract.secret`` or, when
    neither is given, a new one that is not kept.  The map from keys to customers and the number
    of customers withheld go to a folder of their own, which must not be shared.
    """
    secret = secret or spark.conf.get(SECRET_SETTING, None) or secrets.token_hex(32)
    whole = F.floor("total_amount").cast("decimal(38,0)")
    band = F.when(whole >= 1, F.rpad(F.lit("1"), F.length(whole.cast("string")), "0")).otherwise("0").cast("decimal(38,0)")
    people = cr.customer_overview(spark, tables_dir).select(
        "customer_id",
        retention.keyed_hash(F.col("customer_id"), secret).alias("customer_key"),
        "country",
        F.rtrim("state").alias("state"),
        F.year("date_last_order").alias("last_order_year"),
        band.alias("spend_band"),
    )
    ensure_checkpoint_dir(spark)
    people = people.checkpoint()
    traits = ["country", "state", "last_order_year", "spend_band"]
    released = retention.anonymous_traits(people, traits, ["state", "country"], k).checkpoint()
    target, private = (output_path(spark, f"customer_extract{x}", output_dir) for x in ("", "_private"))
    # In the order of their keys, rows say nothing about customer ids.
    _overwrite(released.select("customer_key", *traits).repartitionByRange("customer_key").sortWithinPartitions("customer_key"), target)
    _overwrite(released.select("customer_key", "customer_id"), f"{private}/keys")
    counts = people.agg(F.count(F.lit(1)).alias("customers")).select(
        "customers", (F.col("customers") - released.select(F.count(F.lit(1))).scalar()).alias("withheld")
    )
    _overwrite(counts, f"{private}/counts")
    return spark.read.parquet(target)


REPORTS = {
    "customer_overview": cr.customer_overview,
    "top_lapsed_customers": cr.top_lapsed_customers,
    "customer_activity": cr.customer_activity,
    "active_high_value_customers": cr.active_high_value_customers,
    "monthly_sales": sr.monthly_sales,
    "cumulative_monthly_sales": sr.cumulative_monthly_sales,
    "ranked_monthly_sales": sr.ranked_monthly_sales,
    "monthly_sales_with_tax": sr.monthly_sales_with_tax,
}


def write_all_reports(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the eight reports on one snapshot and write each to its own folder.

    The input files are listed once, before the first report, so files that arrive
    during the run count in none of the reports.  Each folder is overwritten as
    a whole, and Spark's commit protocol publishes it only when complete, so
    a rerun after a stop leaves every folder whole and never doubled.
    Returns the row count of each written report.
    """
    root = output_path(spark, "reports", output_dir)
    tables = Tables(spark, tables_dir).open([*REFERENCE_TABLE_NAMES, "salesorderheader"])
    counts = []
    for name, report in REPORTS.items():
        target = f"{root}/{name}"
        _overwrite(report(spark, tables), target)
        counts.append(
            spark.read.parquet(target).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("report_name"), "row_count"
            )
        )
    result = counts[0]
    for part in counts[1:]:
        result = result.unionByName(part)
    return result


# Child column -> parent table and key, for every reference among the customer, geography and order tables.
REFERENCES: tuple[tuple[str, str, str, str], ...] = (
    ("individual", "customer_id", "customer_account", "customer_id"),
    ("customeraddress", "customer_id", "customer_account", "customer_id"),
    ("salesorderheader", "customer_id", "customer_account", "customer_id"),
    ("individual", "contact_id", "contact", "contact_id"),
    ("customeraddress", "address_id", "address", "address_id"),
    ("address", "state_province_id", "stateprovince", "state_province_id"),
    ("salestaxrate", "state_province_id", "stateprovince", "state_province_id"),
    ("stateprovince", "country_region_code", "countryregion", "country_region_code"),
    ("salesterritory", "country_region_code", "countryregion", "country_region_code"),
    ("customer_account", "territory_id", "salesterritory", "territory_id"),
    ("salesorderheader", "territory_id", "salesterritory", "territory_id"),
)


def reference_integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Child rows whose foreign key finds no parent, for each of the eleven references."""
    t = Tables(spark, tables_dir)
    parts = [
        qa.orphan_counts(t.table(child), column, t.table(parent), key).select(
            F.lit(f"{child}.{column}").alias("child"), F.lit(parent).alias("parent"), "child_rows", "orphan_rows"
        )
        for child, column, parent, key in REFERENCES
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def write_current_orders(spark: SparkSession, orders: DataFrame, path: str) -> None:
    """Make the current row of every order the whole content of the table at ``path``."""
    start_generation(od.current_orders(orders.select(*ORDER_COLUMNS)), path)


def read_current_orders(spark: SparkSession, path: str) -> DataFrame:
    """The current-orders table at ``path``: the highest revision stored of every order."""
    return od.current_orders(stored_versions(spark, path, SCHEMAS["salesorderheader"]))


def fold_current_orders(spark: SparkSession, path: str) -> None:
    """Keep only the current row of every order, so that later reads are shorter."""
    write_current_orders(spark, read_current_orders(spark, path), path)


def merge_order_revisions(spark: SparkSession, path: str, batch: DataFrame) -> DataFrame:
    """Upsert a batch of order rows into the current-orders table at ``path``.

    A new order id is inserted; a present one is replaced only by a higher
    revision; repeats in the batch count once.  The batch's rows are appended
    and readers take the highest revision, so a merge costs as much as its
    batch, and one that was interrupted is put right by merging again.
    """
    append_versions(od.current_orders(batch.select(*ORDER_COLUMNS)), path)
    return read_current_orders(spark, path)
