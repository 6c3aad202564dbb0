"""Activity status change events against a brute-force replay of the feed.

The order rows are made up for the test.  Each batch is delivered as one
file and processed by its own run of the stream, so batch boundaries are
known; the expected events are recomputed from scratch after every batch.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from salesledger.sources import SCHEMAS
from salesledger.streaming import activity

DAYS = 365
POPULATION = [1, 2, 3, 5, 6]

# (customer_id, order_date) per batch; customer 4 is outside the population.
BATCHES = [
    [(1, "2020-01-10"), (2, "2020-06-01"), (3, None), (4, "2020-01-01"), (None, "2020-05-01")],
    [(2, "2021-03-01")],
    [(1, "2021-04-01"), (3, "2021-02-01"), (5, "2019-01-01"), (6, "2020-04-01")],
    [(2, "2020-12-01")],
    [(5, "2022-03-01"), (6, None)],
]


def _rows(batch_no: int, batch):
    names = SCHEMAS["salesorderheader"].fieldNames()
    rows = []
    for i, (customer, day) in enumerate(batch):
        order_date = None if day is None else dt.datetime.fromisoformat(day)
        row = dict(
            sales_order_id=batch_no * 100 + i, revision_number=1, order_date=order_date, status=5,
            online_order_flag=True, customer_id=customer, sales_person_id=None, territory_id=1,
            sub_total=Decimal(1), tax_amt=Decimal(0), freight=Decimal(0), total_due=Decimal(1), comment=None,
            modified_date=dt.datetime(2023, 1, 1) + dt.timedelta(days=batch_no),
        )
        rows.append(tuple(row[n] for n in names))
    return rows


def _expected():
    """Every switch of a population member between consecutive batches, recomputed from scratch."""
    seen: list = []
    events = set()
    previous = {}
    for k, batch in enumerate(BATCHES):
        seen += batch
        dated = [day for _, day in seen if day]
        as_of = max(dt.datetime.fromisoformat(x) for x in dated)
        cutoff = as_of - dt.timedelta(days=DAYS)
        status = {}
        for customer in {c for c, _ in seen if c is not None}:
            days = [dt.datetime.fromisoformat(x) for c, x in seen if c == customer and x]
            last = max(days) if days else None
            status[customer] = ("Active" if last is not None and last >= cutoff else "Inactive", last)
        for customer, (now, last) in status.items():
            before = previous.get(customer)
            if customer in POPULATION and before is not None and before[0] != now:
                events.add((customer, before[0], now, last, as_of, cutoff, k))
        previous = status
    return events


def _run(spark, root):
    """Process every delivered file not yet committed, then stop."""
    schema = SCHEMAS["salesorderheader"]
    population = spark.createDataFrame([(c,) for c in POPULATION], "customer_id bigint")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{root}/landing")
    query = activity.emit_activity_status_changes(
        stream, population, f"{root}/state", f"{root}/events", f"{root}/checkpoints", DAYS, fold_every=2
    )
    query.awaitTermination()
    query.stop()


def _run_batches(spark, root):
    schema = SCHEMAS["salesorderheader"]
    for batch_no, batch in enumerate(BATCHES):
        spark.createDataFrame(_rows(batch_no, batch), schema).coalesce(1).write.mode("append").parquet(
            f"{root}/landing"
        )
        _run(spark, root)


def _events(spark, root):
    return {tuple(r) for r in activity.read_activity_status_changes(spark, f"{root}/events").collect()}


def test_events_match_brute_force(spark, scratch_dir):
    _run_batches(spark, scratch_dir)
    found = _events(spark, scratch_dir)
    assert found == _expected()
    # The hand-checked switches: ageing out, reactivation, a late first order, the cutoff day itself.
    assert {(e[0], e[1], e[2], e[6]) for e in found} == {
        (1, "Active", "Inactive", 1),
        (1, "Inactive", "Active", 2),
        (3, "Inactive", "Active", 2),
        (3, "Active", "Inactive", 4),
        (5, "Inactive", "Active", 4),
        (6, "Active", "Inactive", 4),
    }


def test_replayed_batch_writes_the_same_events(spark, scratch_dir):
    _run_batches(spark, scratch_dir)
    before = _events(spark, scratch_dir)
    # Forget that the last batch was committed, as after a failure before its commit.
    commits = f"{scratch_dir}/checkpoints/activity_status_changes/commits"
    last = len(BATCHES) - 1
    for name in (f"{last}", f".{last}.crc"):
        if os.path.exists(f"{commits}/{name}"):
            os.remove(f"{commits}/{name}")
    _run(spark, scratch_dir)
    assert _events(spark, scratch_dir) == before
