"""Reports with a defined order return rows in that order."""

from __future__ import annotations

from salesledger.plans import customer_reports as cr
from salesledger.plans import sales_reports as sr


def _keys(rows, *cols):
    return [tuple(r[c] for c in cols) for r in rows]


def test_customer_overview_descending_spend(spark, sf001):
    spend = [r.total_amount for r in cr.customer_overview(spark, sf001).collect()]
    assert spend == sorted(spend, reverse=True)


def test_top_lapsed_order_and_cut(spark, sf001):
    rows = cr.top_lapsed_customers(spark, sf001).collect()
    assert len(rows) <= 200
    keys = [(-r.total_amount, r.customer_id) for r in rows]
    assert keys == sorted(keys)
    everyone = cr.lapsed_customers(spark, sf001).collect()
    best = sorted(everyone, key=lambda r: (-r.total_amount, r.customer_id))[:200]
    assert [r.customer_id for r in best] == [r.customer_id for r in rows]


def test_customer_activity_highest_ids(spark, sf001):
    rows = cr.customer_activity(spark, sf001).collect()
    ids = [r.customer_id for r in rows]
    assert ids == sorted(ids, reverse=True) and len(ids) == min(500, cr.customer_overview(spark, sf001).count())


def test_high_value_sort(spark, sf001):
    rows = cr.active_high_value_customers(spark, sf001).collect()
    keys = _keys(rows, "country", "state", "date_last_order")
    assert keys == sorted(keys, key=lambda k: (k[0], k[1], k[2] is not None, k[2]))


def test_monthly_sales_with_tax_sort(spark, sf001):
    rows = sr.monthly_sales_with_tax(spark, sf001).collect()
    keys = _keys(rows, "order_month", "country_region_code", "region")
    assert keys == sorted(keys, key=lambda k: (k[0] is not None, k[0] or "", k[1], k[2]))
    assert {r.country_region_code for r in rows} == {"US"}
