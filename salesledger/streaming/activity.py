"""Activity status change events as order rows arrive.

A customer is Active while their last order lies on or after the as-of date
(the latest order date seen so far) minus ``days`` days, and Inactive
otherwise; a customer whose orders carry no date is Inactive.  Each arriving
batch can change a status in two ways: the customer orders again, or the
as-of date moves forward past the customer's last order.  Only customers in
the batch and customers whose last order falls between the old and the new
cutoff can switch, so each batch reads just those rows of its state.

State lives in two tables under ``state_dir``:

* ``last_orders``: per batch, the customers it changed and their last order date,
  partitioned by the month of that date; the row of the latest batch counts.
* ``as_of``: the as-of date after each batch, partitioned by batch id.

A batch writes its events first (replacing its own partition of the event
table), then its state.  It reads only what earlier batches wrote, so replaying
it after a failure at any point writes the same events and state again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesledger.functions import columns as C
from salesledger.operators.customers import STATUS_ACTIVE, STATUS_INACTIVE
from salesledger.sources.schemas import schema_of
from salesledger.sources.storage import ensure_checkpoint_dir
from salesledger.sources.versions import append_versions, latest_versions, start_generation, stored_versions
from salesledger.sources.writes import overwrite_partitions, read_or_empty

LAST_ORDERS_SCHEMA = schema_of("customer_id bigint, date_last_order timestamp_ntz, batch_id bigint, last_month string")
AS_OF_SCHEMA = schema_of("as_of timestamp_ntz, batch_id bigint")
EVENT_SCHEMA = schema_of(
    "customer_id bigint, previous_status string, customer_status string, date_last_order timestamp_ntz, "
    "as_of_date timestamp_ntz, cutoff timestamp_ntz, batch_id bigint"
)


def _instant(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def _status(last_order: Column, cutoff: Column) -> Column:
    return F.when(last_order >= cutoff, F.lit(STATUS_ACTIVE)).otherwise(F.lit(STATUS_INACTIVE))


def emit_activity_status_changes(
    orders: DataFrame,
    population: DataFrame,
    state_dir: str,
    events_path: str,
    checkpoint_dir: str,
    days: int = 365,
    fold_every: int = 100,
    available_now: bool = True,
) -> StreamingQuery:
    """Append one event per customer of ``population`` whose status switches in a batch.

    ``population`` holds the ``customer_id`` of the customers to report on
    (for instance those of the customer profile); the as-of date still comes
    from every order row, as in the batch reports.  Events carry the status
    before and after the batch, the customer's last order date, the new as-of
    date and cutoff, and the batch id.  A customer's first order is not a
    switch and emits nothing.
    """
    ensure_checkpoint_dir(orders.sparkSession)
    last_orders_path, as_of_path = f"{state_dir}/last_orders", f"{state_dir}/as_of"
    members = population.select("customer_id").distinct().checkpoint()

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch = batch.select("customer_id", "order_date").persist()
        this = F.lit(batch_id).cast("long")
        # The two dates travel as text, which casts back to timestamp_ntz exactly
        # whatever the session or Python time zone.
        old_as_of = (
            read_or_empty(session, as_of_path, AS_OF_SCHEMA)
            .where(F.col("batch_id") < batch_id)
            .agg(F.max("as_of").cast("string"))
            .first()[0]
        )
        batch_as_of = batch.agg(F.max("order_date").cast("string")).first()[0]
        new_as_of = max((d for d in (old_as_of, batch_as_of) if d is not None), key=_instant, default=None)
        old_as_of_col = F.lit(old_as_of).cast("timestamp_ntz")
        new_as_of_col = F.lit(new_as_of).cast("timestamp_ntz")
        old_cutoff = C.days_before(old_as_of_col, days)
        new_cutoff = C.days_before(new_as_of_col, days)

        arrived = (
            batch.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.max("order_date").alias("batch_last"))
        )
        # A replayed batch finds its own rows here and must not see them.
        stored = stored_versions(session, last_orders_path, LAST_ORDERS_SCHEMA).where(F.col("batch_id") < batch_id)
        if batch_id and batch_id % fold_every == 0:
            start_generation(latest_versions(stored, "customer_id", "batch_id"), last_orders_path, "last_month")
        known = stored.join(arrived, "customer_id", "left_semi")
        prior = latest_versions(known, "customer_id", "batch_id").select(
            "customer_id", F.col("date_last_order").alias("old_last"), F.lit(True).alias("_seen")
        )
        ordered = arrived.join(prior, "customer_id", "left").select(
            "customer_id", "old_last", F.greatest("old_last", "batch_last").alias("new_last"), "_seen"
        )
        # Customers outside the batch switch only from Active to Inactive, when
        # their unchanged last order falls behind the cutoff's new position.  The
        # months between the cutoffs name the candidates; a last order date never
        # moves back, so one with any later row is still active.
        old_month, new_month = C.month_label(old_cutoff), C.month_label(new_cutoff)
        passed = (
            stored.where(F.col("last_month").between(old_month, new_month))
            .where((F.col("date_last_order") >= old_cutoff) & (F.col("date_last_order") < new_cutoff))
            .groupBy("customer_id")
            .agg(F.max("date_last_order").alias("date_last_order"))
        )
        later = stored.where((F.col("last_month") >= new_month) & (F.col("date_last_order") >= new_cutoff))
        aged = (
            passed.join(later.join(passed, "customer_id", "left_semi"), "customer_id", "left_anti")
            .join(arrived, "customer_id", "left_anti")
            .select("customer_id", F.col("date_last_order").alias("old_last"), F.col("date_last_order").alias("new_last"))
        )
        candidates = ordered.where("_seen").select("customer_id", "old_last", "new_last").unionByName(aged)
        events = (
            candidates.join(members, "customer_id", "left_semi")
            .select(
                "customer_id",
                _status(F.col("old_last"), old_cutoff).alias("previous_status"),
                _status(F.col("new_last"), new_cutoff).alias("customer_status"),
                F.col("new_last").alias("date_last_order"),
                new_as_of_col.alias("as_of_date"),
                new_cutoff.alias("cutoff"),
                this.alias("batch_id"),
            )
            .where(F.col("previous_status") != F.col("customer_status"))
        )
        overwrite_partitions(events, events_path, ["batch_id"])

        changed = ordered.select(
            "customer_id",
            F.col("new_last").alias("date_last_order"),
            this.alias("batch_id"),
            C.month_label("new_last").alias("last_month"),
        )
        append_versions(changed, last_orders_path, "last_month")
        as_of_row = session.range(1).select(new_as_of_col.alias("as_of"), this.alias("batch_id"))
        overwrite_partitions(as_of_row, as_of_path, ["batch_id"])
        batch.unpersist()

    writer = orders.writeStream.foreachBatch(process).option(
        "checkpointLocation", f"{checkpoint_dir}/activity_status_changes"
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_activity_status_changes(spark, events_path: str) -> DataFrame:
    """The event table written by :func:`emit_activity_status_changes`, in its column order."""
    return read_or_empty(spark, events_path, EVENT_SCHEMA).select(*EVENT_SCHEMA.fieldNames())
