"""Watermarked daily revenue: days close once the watermark passes, rows later than that are dropped.

The order rows are made up for the test; each file is processed by its own
run of the stream, so the watermark carried between runs is exercised too.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from salesledger.sources import SCHEMAS
from salesledger.streaming import orders as so

# (order day, territory, amount) per delivered file; the lateness allowance is 30 days.
FILES = [
    [("2021-01-01", 1, "10"), ("2021-01-01", 1, "5"), ("2021-01-05", 2, "7"), ("2021-03-01", 1, "1")],
    # After the first file the watermark is 2021-01-30: the 2021-01-02 row is too late.
    [("2021-01-02", 1, "100"), ("2021-02-15", 2, "3"), ("2021-05-01", 1, "2")],
]
# After the second file the watermark is 2021-04-01, so 2021-05-01 stays open.
EXPECTED = {
    (dt.date(2021, 1, 1), 1, 2, Decimal("15")),
    (dt.date(2021, 1, 5), 2, 1, Decimal("7")),
    (dt.date(2021, 2, 15), 2, 1, Decimal("3")),
    (dt.date(2021, 3, 1), 1, 1, Decimal("1")),
}


def _rows(file_no, rows):
    names = SCHEMAS["salesorderheader"].fieldNames()
    out = []
    for i, (day, territory, amount) in enumerate(rows):
        row = dict(
            sales_order_id=file_no * 100 + i, revision_number=1, order_date=dt.datetime.fromisoformat(day), status=5,
            online_order_flag=True, customer_id=1, sales_person_id=None, territory_id=territory,
            sub_total=Decimal(amount), tax_amt=Decimal(0), freight=Decimal(0), total_due=Decimal(amount),
            comment=None, modified_date=dt.datetime(2021, 6, 1) + dt.timedelta(days=file_no),
        )
        out.append(tuple(row[n] for n in names))
    return out


def test_late_rows_are_dropped_and_open_days_wait(spark, scratch_dir):
    schema = SCHEMAS["salesorderheader"]
    for file_no, rows in enumerate(FILES):
        spark.createDataFrame(_rows(file_no, rows), schema).coalesce(1).write.mode("append").parquet(
            f"{scratch_dir}/landing"
        )
        stream = so.order_stream(spark, f"{scratch_dir}/landing", max_files_per_trigger=1)
        query = so.watermarked_daily_revenue(stream, f"{scratch_dir}/daily", f"{scratch_dir}/checkpoints", "30 days")
        query.awaitTermination()
        query.stop()
    found = {
        (r.order_day, r.territory_id, r.order_rows, r.total_due_sum.normalize())
        for r in spark.read.parquet(f"{scratch_dir}/daily").collect()
    }
    assert found == {(d, t, n, a.normalize()) for d, t, n, a in EXPECTED}
