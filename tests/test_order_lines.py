"""Order lines: hand-worked costs, quarantine, reconciliation, baskets and restatements."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from salesledger.operators.orders import revenue_restatements
from salesledger.plans import jobs
from salesledger.sources import SCHEMAS, Tables


def table(spark, name: str, rows: list[dict]):
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows], schema)


def order(number: int, day: str | None, total: str = "10", revision: int = 1, recorded: str | None = None, **more) -> dict:
    date = day and dt.datetime.fromisoformat(day)
    amount = Decimal(total)
    return dict(
        sales_order_id=number, revision_number=revision, order_date=date, status=5, sub_total=amount, total_due=amount,
        modified_date=dt.datetime.fromisoformat(recorded) if recorded else date, **more,
    )


def line(number: int, order_id: int, product: int, qty: int, total: str) -> dict:
    return dict(sales_order_detail_id=number, sales_order_id=order_id, product_id=product, order_qty=qty, line_total=Decimal(total))


@pytest.fixture(scope="module")
def shop(spark):
    orders = [order(1, "2023-01-10"), order(1, "2023-02-10", revision=2), order(2, "2023-03-01"), order(3, None), order(4, "2022-12-31")]
    lines = [line(1, 1, 7, 2, "30"), line(2, 2, 7, -1, "-15"), line(3, 3, 7, 1, "15"), line(4, 4, 7, 1, "15"), line(5, 2, 8, 1, "4"),
             line(6, 9, 7, 1, "1"), line(7, 1, 99, 1, "1"), line(8, 9, 99, 1, "1")]
    products = [dict(product_id=7, category="Bikes"), dict(product_id=8, category=None)]
    costs = [(1, 7, "2023-01-01", "5"), (2, 7, "2023-02-10", "6"), (3, 7, "2023-02-10", "7"), (4, 7, "2023-03-01", "8.5")]
    costs = [dict(product_cost_id=i, product_id=p, start_date=dt.datetime.fromisoformat(d), standard_cost=Decimal(c)) for i, p, d, c in costs]
    data = {"salesorderheader": orders, "salesorderdetail": lines, "product": products, "productcosthistory": costs}
    return {name: table(spark, name, rows) for name, rows in data.items()}


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_fact_and_quarantine_add_up_to_the_input(spark, folder, request, scratch_dir):
    tables_dir = request.getfixturevalue(folder)
    for _ in range(2):  # a rerun replaces both tables
        fact = jobs.sales_line_fact(spark, tables_dir, scratch_dir)
        rest = spark.read.parquet(f"{scratch_dir}/sales_line_quarantine")
        ids = [r[0] for df in (fact, rest) for r in df.select("sales_order_detail_id").collect()]
        assert sorted(ids) == sorted(r[0] for r in Tables(spark, tables_dir).salesorderdetail.select("sales_order_detail_id").collect())


def test_a_late_revision_moves_an_order_to_another_month(spark):
    rows = [
        order(1, "2023-01-05", "100", 1, "2023-01-06"),
        order(1, "2023-01-05", "100", 1, "2023-01-06"),  # a repeat
        order(2, "2023-01-07", "10", 1, "2023-03-02"),  # recorded late
        order(1, "2023-02-05", "90", 3, "2023-03-10"),  # moves the order to February
        order(1, "2023-01-05", "95", 2, "2023-04-01"),  # an older revision, later still
        order(3, "2023-02-08", "5", 1, "2023-02-09"),
        order(4, None, "7", 1, "2023-02-09"),
    ]
    found = revenue_restatements(table(spark, "salesorderheader", rows)).collect()
    assert {tuple(r) for r in found} == {
        ("2023-01", "2023-01", 1, 100, 100),
        ("2023-01", "2023-03", 1, 10, -90),
        ("2023-01", "2023-04", 1, 10, 0),
        ("2023-02", "2023-02", 1, 5, 5),
        ("2023-02", "2023-03", 2, 95, 90),
    }
