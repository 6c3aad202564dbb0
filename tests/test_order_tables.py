"""Tables kept current as order rows arrive, with answers worked out by hand.

The order rows are made up for the test.  Each batch arrives as one file.
"""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal

import pytest

from salesledger.plans import jobs
from salesledger.sources import SCHEMAS
from salesledger.sources.versions import stored_versions
from salesledger.streaming import orders as so

LATE_EVENING, NEXT_DAY, FEBRUARY = dt.datetime(2021, 1, 1, 23, 30), dt.datetime(2021, 1, 2), dt.datetime(2021, 2, 1)

# (order id, revision, order date, customer, territory, total)
BATCHES = [
    [(1, 1, LATE_EVENING, 7, 1, 10), (2, 2, NEXT_DAY, 7, 1, 20)],
    # A newer revision of order 1, an older one of order 2, and an order without date and customer.
    [(1, 2, LATE_EVENING, 7, 1, 15), (2, 1, NEXT_DAY, 7, 1, 19), (3, 1, None, None, None, 5)],
    # The same row twice.
    [(4, 1, FEBRUARY, 8, 2, 40), (4, 1, FEBRUARY, 8, 2, 40)],
]
CURRENT = {(1, 2, 15), (2, 2, 20), (3, 1, 5), (4, 1, 40)}
CUSTOMERS = {(7, 4, 64, NEXT_DAY), (None, 1, 5, None), (8, 2, 80, FEBRUARY)}
DAYS = {(LATE_EVENING.date(), 1, 2, 25), (NEXT_DAY.date(), 1, 2, 39), (FEBRUARY.date(), 2, 2, 80)}
MONTHS = {("2021-01", "US", "Northwest", 2, 1, 0, 64), ("2021-02", "CA", "Canada", 1, 1, 0, 80)}


def order_rows(spark, batch):
    names = SCHEMAS["salesorderheader"].fieldNames()
    rows = []
    for order, revision, day, customer, territory, total in batch:
        row = dict.fromkeys(names) | dict(
            sales_order_id=order, revision_number=revision, order_date=day, customer_id=customer, territory_id=territory,
            sub_total=Decimal(total), tax_amt=Decimal(0), freight=Decimal(0), total_due=Decimal(total),
            status=5, online_order_flag=True, modified_date=dt.datetime(2023, 1, 1),
        )
        rows.append(tuple(row[n] for n in names))
    return spark.createDataFrame(rows, SCHEMAS["salesorderheader"])


def current(table):
    rows = [(r.sales_order_id, r.revision_number, int(r.total_due)) for r in table.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def rows_of(table):
    rows = [tuple(int(v) if isinstance(v, Decimal) else v for v in r) for r in table.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def territories(spark):
    return spark.createDataFrame(
        [(1, "Northwest", "US", "North America"), (2, "Canada", "CA", "North America")],
        "territory_id bigint, name string, country_region_code string, territory_group string",
    )


STREAMS = {
    "current orders": (
        lambda s, root, fold: so.maintain_current_orders(s, f"{root}/table", f"{root}/progress", fold),
        lambda spark, root: current(jobs.read_current_orders(spark, f"{root}/table")),
        CURRENT,
    ),
    "customer statistics": (
        lambda s, root, fold: so.maintain_customer_order_stats(s, f"{root}/table", f"{root}/progress", fold),
        lambda spark, root: rows_of(so.read_customer_order_stats(spark, f"{root}/table")),
        CUSTOMERS,
    ),
    "daily revenue": (
        lambda s, root, fold: so.maintain_daily_territory_revenue(s, f"{root}/table", f"{root}/progress", fold),
        lambda spark, root: rows_of(so.read_daily_territory_revenue(spark, f"{root}/table")),
        DAYS,
    ),
    "monthly sales": (
        lambda s, root, fold: so.maintain_monthly_sales(
            s, territories(s.sparkSession), f"{root}/state", f"{root}/table", f"{root}/progress", fold
        ),
        lambda spark, root: rows_of(so.read_monthly_sales(spark, f"{root}/table")),
        MONTHS,
    ),
}


def deliver(spark, root, batch):
    order_rows(spark, batch).coalesce(1).write.mode("append").parquet(f"{root}/landing")


def run(spark, root, start, fold_every):
    query = start(so.order_stream(spark, f"{root}/landing", max_files_per_trigger=1), root, fold_every)
    query.awaitTermination()
    query.stop()


def files(root):
    return set(glob.glob(f"{root}/table/**/*.parquet", recursive=True))


@pytest.mark.parametrize("name", STREAMS)
def test_streamed_table_after_restarts(spark, scratch_dir, name):
    start, read, expected = STREAMS[name]
    for batch in BATCHES:
        deliver(spark, scratch_dir, batch)
        run(spark, scratch_dir, start, fold_every=1)
    assert read(spark, scratch_dir) == expected


@pytest.mark.parametrize("name", STREAMS)
def test_replay_restores_a_batch_whose_output_was_lost(spark, scratch_dir, name):
    start, read, expected = STREAMS[name]
    for batch in BATCHES:
        deliver(spark, scratch_dir, batch)
        before = files(scratch_dir)
        run(spark, scratch_dir, start, fold_every=100)
    # As after a stop in the middle of the last write: its files and its commit are missing.
    (progress,) = glob.glob(f"{scratch_dir}/progress/*/commits")
    last = len(BATCHES) - 1
    for path in [*(files(scratch_dir) - before), f"{progress}/{last}", f"{progress}/.{last}.crc"]:
        if os.path.exists(path):
            os.remove(path)
    assert read(spark, scratch_dir) != expected
    run(spark, scratch_dir, start, fold_every=100)
    assert read(spark, scratch_dir) == expected


def test_month_reads_few_partitions_after_folds(spark, scratch_dir):
    start, read, _ = STREAMS["monthly sales"]
    for order in range(6):
        deliver(spark, scratch_dir, [(order, 1, FEBRUARY, order % 2, 2, 10)])
    run(spark, scratch_dir, start, fold_every=2)
    assert read(spark, scratch_dir) == {("2021-02", "CA", "Canada", 6, 2, 0, 60)}
    for name, schema in {"contributions": so.CONTRIBUTION_SCHEMA, "amounts": so.AMOUNT_SCHEMA}.items():
        state = stored_versions(spark, f"{scratch_dir}/state/{name}", schema)
        assert {r.batch_id for r in state.select("batch_id").distinct().collect()} == {3, 4, 5}


def test_valid_rows_and_quarantine(spark, scratch_dir):
    for batch in BATCHES:
        deliver(spark, scratch_dir, batch)
        stream = so.order_stream(spark, f"{scratch_dir}/landing")
        for query in so.ingest_sales_orders(
            stream, f"{scratch_dir}/orders", f"{scratch_dir}/quarantine", f"{scratch_dir}/progress"
        ):
            query.awaitTermination()
    months = sorted(r.order_month for r in so.read_valid_orders(spark, f"{scratch_dir}/orders").collect())
    assert months == ["2021-01"] * 4 + ["2021-02"] * 2
    rejected = [(r.sales_order_id, r.reason) for r in spark.read.parquet(f"{scratch_dir}/quarantine").collect()]
    assert rejected == [(3, "missing_order_date")]


def test_merged_revisions_survive_a_stopped_fold(spark, scratch_dir, monkeypatch):
    path = f"{scratch_dir}/table"
    jobs.write_current_orders(spark, order_rows(spark, BATCHES[0]), path)
    for batch in BATCHES[1:]:
        jobs.merge_order_revisions(spark, path, order_rows(spark, batch))
    assert current(jobs.read_current_orders(spark, path)) == CURRENT

    def stop(*_args, **_options):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        # The new folder is written by then, but not yet named as the one in use.
        patched.setattr(type(spark), "createDataFrame", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            jobs.fold_current_orders(spark, path)
    assert current(jobs.read_current_orders(spark, path)) == CURRENT
    again = order_rows(spark, BATCHES[1])
    assert current(jobs.merge_order_revisions(spark, path, again)) == CURRENT
    jobs.fold_current_orders(spark, path)
    assert current(jobs.merge_order_revisions(spark, path, again)) == CURRENT
    jobs.write_current_orders(spark, order_rows(spark, BATCHES[0]), path)
    assert current(jobs.read_current_orders(spark, path)) == {(1, 1, 10), (2, 2, 20)}
