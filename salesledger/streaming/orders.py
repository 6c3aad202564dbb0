"""Streaming jobs over the order feed.

Each job reads arriving order files (see :func:`order_stream`) and keeps one
output table current.  Progress lives in the job's checkpoint folder; every
write is either a Spark file sink (exactly-once through its commit log), an
append of row versions of which readers take the latest, or a replacement of
partitions that the batch computes whole, so replaying a batch changes nothing.
Tables of row versions are folded to one row per key every ``fold_every`` batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from salesledger.functions import columns as C
from salesledger.operators import orders as od
from salesledger.operators import sales as sa
from salesledger.plans import jobs
from salesledger.sources import SCHEMAS
from salesledger.sources.schemas import ORDER_COLUMNS, schema_of
from salesledger.sources.storage import ensure_checkpoint_dir
from salesledger.sources.versions import (
    append_versions,
    latest_versions,
    replace_partitions,
    start_generation,
    stored_versions,
)
from salesledger.sources.writes import overwrite_partitions, read_or_empty


def order_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Order files arriving in ``landing_dir``, read with the declared schema, oldest first."""
    reader = spark.readStream.schema(SCHEMAS["salesorderheader"]).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def _start(writer, available_now: bool) -> StreamingQuery:
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def ingest_sales_orders(
    orders: DataFrame,
    orders_path: str,
    quarantine_path: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Append valid rows to the orders table by order month, invalid ones to the quarantine.

    Both outputs are file sinks: each records its committed batches in a log
    beside the data, so after any number of restarts a reader of either
    folder sees every input row exactly once.  Repeats and revisions are
    appended as they come.
    """
    return [
        _start(
            od.valid_orders(orders)
            .writeStream.format("parquet")
            .outputMode("append")
            .partitionBy("order_month")
            .option("checkpointLocation", f"{checkpoint_dir}/orders")
            .option("path", orders_path),
            available_now,
        ),
        _start(
            od.invalid_orders(orders)
            .writeStream.format("parquet")
            .outputMode("append")
            .option("checkpointLocation", f"{checkpoint_dir}/quarantine")
            .option("path", quarantine_path),
            available_now,
        ),
    ]


def maintain_current_orders(
    orders: DataFrame,
    table_path: str,
    checkpoint_dir: str,
    fold_every: int = 100,
    available_now: bool = True,
) -> StreamingQuery:
    """Merge every arriving batch into the current-orders table by order id.

    A row is inserted when its id is new and replaces the stored row only
    with a higher revision, so repeats and late older revisions change
    nothing and a replayed batch leaves the table as it was.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % fold_every == 0:
            jobs.fold_current_orders(batch.sparkSession, table_path)
        jobs.merge_order_revisions(batch.sparkSession, table_path, batch)

    return _start(
        orders.writeStream.foreachBatch(merge).option("checkpointLocation", f"{checkpoint_dir}/current_orders"),
        available_now,
    )


CUSTOMER_STATS_SCHEMA = schema_of(
    "customer_id bigint, number_orders bigint, total_amount decimal(38,3), date_last_order timestamp_ntz"
)


def maintain_customer_order_stats(
    orders: DataFrame,
    table_path: str,
    checkpoint_dir: str,
    fold_every: int = 100,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep each customer's order rows, spend and last order date in a table keyed by customer id.

    Spark's state store keeps the running count, exact sum and maximum per
    customer; each batch appends only the customers it changed.  The count
    grows with every change, so it tells which row is the latest.
    """
    running = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("number_orders"),
        F.sum("total_due").alias("_sum"),
        F.max("order_date").alias("date_last_order"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % fold_every == 0:
            start_generation(read_customer_order_stats(batch.sparkSession, table_path), table_path)
        changed = batch.select(
            "customer_id",
            "number_orders",
            F.round("_sum", 3).cast("decimal(38,3)").alias("total_amount"),
            "date_last_order",
        )
        append_versions(changed, table_path)

    return _start(
        running.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", f"{checkpoint_dir}/customer_order_stats"),
        available_now,
    )


DAILY_SCHEMA = schema_of(
    "order_day date, territory_id bigint, order_rows bigint, total_due_sum decimal(38,4)"
)


def maintain_daily_territory_revenue(
    orders: DataFrame, table_path: str, checkpoint_dir: str, fold_every: int = 100, available_now: bool = True
) -> StreamingQuery:
    """Daily order rows and revenue per territory id, late rows included.

    The state store holds one running row per day and territory; each batch
    appends only the days it changed.  The row count grows with every change,
    so it tells which row is the latest.
    """
    daily = (
        orders.where(F.col("order_date").isNotNull())
        .groupBy(F.to_date("order_date").alias("order_day"), "territory_id")
        .agg(F.count(F.lit(1)).alias("order_rows"), F.sum("total_due").alias("total_due_sum"))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % fold_every == 0:
            start_generation(read_daily_territory_revenue(batch.sparkSession, table_path), table_path)
        append_versions(batch.withColumn("total_due_sum", F.col("total_due_sum").cast("decimal(38,4)")), table_path)

    return _start(
        daily.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", f"{checkpoint_dir}/daily_territory_revenue"),
        available_now,
    )


def watermarked_daily_revenue(
    orders: DataFrame,
    output_path: str,
    checkpoint_dir: str,
    allowed_lateness: str = "30 days",
    available_now: bool = True,
) -> StreamingQuery:
    """Daily territory revenue, each day closed once the event-time watermark passes it.

    The watermark trails the latest order date seen by ``allowed_lateness``;
    rows for a day already closed are dropped, and each day is written once,
    final, through a file sink.
    """
    events = orders.where(F.col("order_date").isNotNull()).withColumn(
        # Order dates carry no zone; reading them as UTC keeps days the same in every session.
        "_event_time", F.concat(F.col("order_date").cast("string"), F.lit("Z")).cast("timestamp")
    )
    daily = (
        events.withWatermark("_event_time", allowed_lateness)
        .groupBy(F.window("_event_time", "1 day").alias("_day"), "territory_id")
        .agg(F.count(F.lit(1)).alias("order_rows"), F.sum("total_due").cast("decimal(38,4)").alias("total_due_sum"))
        .select(F.date_from_unix_date(F.floor(F.unix_seconds("_day.start") / 86400).cast("int")).alias("order_day"), "territory_id", "order_rows", "total_due_sum")
    )
    return _start(
        daily.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", f"{checkpoint_dir}/watermarked_daily_revenue")
        .option("path", output_path),
        available_now,
    )


CONTRIBUTION_SCHEMA = StructType(
    [
        StructField("country_region_code", StringType()),
        StructField("region", StringType()),
        StructField("kind", StringType()),
        StructField("value", LongType()),
        StructField("order_month", StringType()),
        StructField("batch_id", LongType()),
    ]
)
AMOUNT_SCHEMA = schema_of(
    "country_region_code string, region string, amount decimal(38,4), order_month string, batch_id bigint"
)
MONTHLY_SCHEMA = schema_of(
    "country_region_code string, region string, number_orders bigint, number_customers bigint, "
    "number_salespersons bigint, total_amount bigint, order_month string"
)
_STATE_PARTITIONS = ("order_month", "batch_id")
_COUNTED = {"number_orders": "sales_order_id", "number_customers": "customer_id", "number_salespersons": "sales_person_id"}


def maintain_monthly_sales(
    orders: DataFrame,
    territories: DataFrame,
    state_dir: str,
    table_path: str,
    checkpoint_dir: str,
    fold_every: int = 100,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the monthly regional sales table exact as order rows arrive.

    Exact distinct counts cannot be merged from partial counts, so each batch
    stores its distinct (group, counted id) contributions and its partial
    sums, partitioned by month and batch id; the months a batch touches are
    then recomputed from that state and their result partitions replaced.
    A replayed batch overwrites its own state partitions with the same rows,
    so restarts neither lose nor double anything, and late rows for an old
    month update that month.  Every ``fold_every`` batches the state of all
    earlier batches becomes one partition per month, which bounds how many a
    touched month reads.
    """
    spark = orders.sparkSession
    ensure_checkpoint_dir(spark)
    contributions_path, amounts_path = f"{state_dir}/contributions", f"{state_dir}/amounts"

    def fold(session: SparkSession, batch_id: int) -> None:
        # A replayed batch finds its own rows here and must not fold them.
        earlier = F.col("batch_id") < batch_id
        folded = F.lit(batch_id - 1).cast("long").alias("batch_id")
        counted = stored_versions(session, contributions_path, CONTRIBUTION_SCHEMA).where(earlier).drop("batch_id").distinct()
        start_generation(counted.select("*", folded), contributions_path, *_STATE_PARTITIONS)
        summed = (
            stored_versions(session, amounts_path, AMOUNT_SCHEMA)
            .where(earlier)
            .groupBy(*sa.REGION_KEYS, "order_month")
            .agg(F.sum("amount").cast("decimal(38,4)").alias("amount"))
        )
        start_generation(summed.select(*sa.REGION_KEYS, "amount", "order_month", folded), amounts_path, *_STATE_PARTITIONS)

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        if batch_id and batch_id % fold_every == 0:
            fold(session, batch_id)
        rows = sa.orders_in_territories(batch, territories).withColumn("order_month", C.month_label("order_date")).persist()
        counted = F.explode(
            F.array(*[F.struct(F.lit(name).alias("kind"), F.col(col).alias("value")) for name, col in _COUNTED.items()])
        )
        contributions = (
            rows.select("order_month", *sa.REGION_KEYS, counted.alias("_c"))
            .select(*sa.REGION_KEYS, "_c.kind", "_c.value", "order_month")
            .where(F.col("value").isNotNull())
            .distinct()
            .withColumn("batch_id", F.lit(batch_id).cast("long"))
        )
        amounts = (
            rows.groupBy(*sa.REGION_KEYS, "order_month")
            .agg(F.sum("total_due").cast("decimal(38,4)").alias("amount"))
            .select(*sa.REGION_KEYS, "amount", "order_month", F.lit(batch_id).cast("long").alias("batch_id"))
        )
        replace_partitions(contributions, contributions_path, *_STATE_PARTITIONS)
        replace_partitions(amounts, amounts_path, *_STATE_PARTITIONS)

        # A batch touches at most every calendar month in the data, a bounded set;
        # as literals they prune the state tables to those month partitions.
        touched = [r[0] for r in rows.select("order_month").distinct().collect()]
        rows.unpersist()
        if not touched:
            return
        months = [m for m in touched if m is not None]
        wanted = F.col("order_month").isin(months) if months else F.lit(False)
        if len(months) < len(touched):
            wanted = wanted | F.col("order_month").isNull()

        def in_touched(df: DataFrame) -> DataFrame:
            return df.where(wanted)

        state = in_touched(stored_versions(session, contributions_path, CONTRIBUTION_SCHEMA))
        counts = state.groupBy("order_month", *sa.REGION_KEYS).agg(
            *[F.count_distinct(F.when(F.col("kind") == name, F.col("value"))).alias(name) for name in _COUNTED]
        )
        sums = in_touched(stored_versions(session, amounts_path, AMOUNT_SCHEMA)).groupBy(
            "order_month", *sa.REGION_KEYS
        ).agg(C.whole_amount(F.sum("amount")).alias("total_amount"))
        keys = ["order_month", *sa.REGION_KEYS]
        joined = sums.join(counts, [sums[k].eqNullSafe(counts[k]) for k in keys], "left").select(
            *[sums[k] for k in sa.REGION_KEYS],
            *[F.coalesce(counts[name], F.lit(0)).alias(name) for name in _COUNTED],
            "total_amount",
            sums["order_month"],
        )
        overwrite_partitions(joined.checkpoint(), table_path, ["order_month"])

    return _start(
        orders.writeStream.foreachBatch(process).option("checkpointLocation", f"{checkpoint_dir}/monthly_sales"),
        available_now,
    )


def read_daily_territory_revenue(spark: SparkSession, table_path: str) -> DataFrame:
    """The streamed daily territory revenue table."""
    return latest_versions(stored_versions(spark, table_path, DAILY_SCHEMA), ["order_day", "territory_id"], "order_rows")


def read_customer_order_stats(spark: SparkSession, table_path: str) -> DataFrame:
    """The streamed customer order statistics table."""
    return latest_versions(stored_versions(spark, table_path, CUSTOMER_STATS_SCHEMA), "customer_id", "number_orders")


def read_monthly_sales(spark: SparkSession, table_path: str) -> DataFrame:
    """The streamed monthly sales table in report column order."""
    return read_or_empty(spark, table_path, MONTHLY_SCHEMA).select(
        "order_month", *sa.REGION_KEYS, *_COUNTED, "total_amount"
    )


def read_valid_orders(spark: SparkSession, orders_path: str) -> DataFrame:
    """The streamed orders table: input columns plus ``order_month``."""
    schema = StructType(SCHEMAS["salesorderheader"].fields + [StructField("order_month", StringType())])
    return spark.read.schema(schema).parquet(orders_path).select(*ORDER_COLUMNS, "order_month")
