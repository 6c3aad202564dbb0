"""Relations the reports must keep between each other and under re-partitioned input."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from salesledger.operators import customers as cu
from salesledger.operators import sales as sa
from salesledger.plans import customer_reports as cr
from salesledger.plans import order_reports as orr
from salesledger.plans import sales_reports as sr
from salesledger.sources import Tables
from tests.comparison import multiset_difference, rows_of


def test_results_do_not_depend_on_partitioning(spark, sf001):
    t = Tables(spark, sf001)
    plain = sa.monthly_rollup(sa.orders_in_territories(t.salesorderheader, t.salesterritory))
    shuffled = sa.monthly_rollup(
        sa.orders_in_territories(t.salesorderheader.repartition(13, F.rand(3)), t.salesterritory)
    )
    assert multiset_difference(rows_of(plain.collect()), rows_of(shuffled.collect())) == ""


def test_one_current_address_per_customer(spark, odd):
    t = Tables(spark, odd)
    addresses = cu.current_address(t.customeraddress, t.address, t.stateprovince, t.countryregion)
    assert addresses.count() == addresses.select("customer_id").distinct().count()


def test_running_total_ends_at_region_sum(spark, sf001):
    rows = sr.cumulative_monthly_sales(spark, sf001).collect()
    by_region = {}
    for r in rows:
        by_region.setdefault((r.country_region_code, r.region), []).append(r)
    for months in by_region.values():
        last = max(months, key=lambda r: (r.order_month is not None, r.order_month or ""))
        assert last.cumulative_total_with_tax == sum(r.total_amount for r in months)


def test_lapsed_and_high_value_are_disjoint(spark, sf001):
    lapsed = {r.customer_id for r in cr.lapsed_customers(spark, sf001).collect()}
    active = {r.customer_id for r in cr.active_high_value_customers(spark, sf001).collect()}
    assert lapsed and active and not lapsed & active


def test_any_country_restricted_equals_three_countries(spark, sf001):
    three = rows_of(cr.active_high_value_customers(spark, sf001).collect())
    anywhere = cr.high_value_customers_any_country(spark, sf001).where(
        F.col("country").isin("Canada", "United States", "Mexico")
    )
    assert multiset_difference(rows_of(anywhere.collect()), three) == ""


def test_all_countries_us_rows_equal_one_country(spark, sf001):
    us = sr.monthly_sales_with_tax_all_countries(spark, sf001).where(F.col("country_region_code") == "US")
    assert multiset_difference(rows_of(us.collect()), rows_of(sr.monthly_sales_with_tax(spark, sf001).collect())) == ""


def test_tax_share_is_a_fraction(spark, odd):
    for r in sr.country_tax_profile(spark, odd).collect():
        assert 0.0 <= r.perc_provinces_w_tax <= 1.0


def test_unmatched_and_matched_rows_cover_every_order(spark, odd):
    t = Tables(spark, odd)
    matched = sa.orders_in_territories(t.salesorderheader, t.salesterritory).count()
    unmatched = sr.unmatched_territory_orders(spark, odd).agg(F.sum("order_rows")).collect()[0][0]
    assert matched + unmatched == t.salesorderheader.count()


def test_current_orders_counts_distinct_ids(spark, odd):
    t = Tables(spark, odd)
    assert orr.current_sales_orders(spark, odd).count() == t.salesorderheader.select("sales_order_id").distinct().count()


def test_monthly_current_orders_keeps_order_counts(spark, sf001):
    raw = {(r.order_month, r.region): r.number_orders for r in sr.monthly_sales(spark, sf001).collect()}
    current = {(r.order_month, r.region): r.number_orders for r in sr.monthly_sales_current_orders(spark, sf001).collect()}
    assert raw == current


def test_cohort_size_bounds_later_months(spark, sf001):
    rows = orr.first_order_cohorts(spark, sf001).collect()
    size = {r.cohort_month: r.customers for r in rows if r.months_since == 0}
    assert all(r.customers <= size[r.cohort_month] for r in rows)


def test_approx_distinct_within_five_percent(spark, sf001):
    exact = {(r.order_month, r.region, r.country_region_code): r.number_customers for r in sr.monthly_sales(spark, sf001).collect()}
    approx = {
        (r.order_month, r.region, r.country_region_code): r.approx_customers
        for r in sr.approx_monthly_distinct_customers(spark, sf001).collect()
    }
    assert exact.keys() == approx.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n


def test_spend_quantiles_rank_error(spark, sf001):
    spend = {}
    for r in cr.customer_overview(spark, sf001).collect():
        spend.setdefault(r.country, []).append(float(r.total_amount))
    for r in cr.approx_customer_spend_quantiles(spark, sf001).collect():
        values = sorted(spend[r.country])
        n = len(values)
        assert r.customers == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert got in values
            share = sum(v <= got for v in values) / n
            assert abs(share - q) <= max(0.01, 1 / n) or values.index(got) == math.ceil(q * n) - 1


def test_heavy_customers_bounds(spark, odd):
    t = Tables(spark, odd)
    rows = t.salesorderheader.where(F.col("customer_id").isNotNull())
    n = rows.count()
    counts = {r.customer_id: r["count"] for r in rows.groupBy("customer_id").count().collect()}
    got = {r.customer_id: r.approx_rows for r in orr.approx_heavy_customers(spark, odd).collect()}
    assert {c for c, k in counts.items() if k >= 0.01 * n} <= set(got)
    assert all(counts[c] >= 0.005 * n and abs(v - counts[c]) <= 0.005 * n for c, v in got.items())


def test_sample_is_within_four_sigma_per_territory(spark, sf001):
    t = Tables(spark, sf001)
    sample = orr.sample_orders_by_territory(spark, sf001)
    sizes = {r.territory_id: r["count"] for r in t.salesorderheader.groupBy("territory_id").count().collect()}
    kept = {r.territory_id: r["count"] for r in sample.groupBy("territory_id").count().collect()}
    for territory, m in sizes.items():
        assert abs(kept.get(territory, 0) - 0.01 * m) <= 4 * math.sqrt(m * 0.0099) + 1e-9
    assert sample.columns == t.salesorderheader.columns
    assert multiset_difference(rows_of(sample.collect()), rows_of(orr.sample_orders_by_territory(spark, sf001).collect())) == ""


def test_last_month_of_transitions_agrees_with_the_status_report(spark, odd):
    months = cr.activity_status_transitions_monthly(spark, odd).collect()
    last = months[-1]
    status = cu.activity_status(
        cr.profile(Tables(spark, odd), "I"), cu.activity_cutoff(Tables(spark, odd).salesorderheader)
    )
    dated = status.where(F.col("date_last_order").isNotNull())
    assert last.known_customers == dated.count()
    assert last.active_customers == status.where(F.col("customer_status") == "Active").count()
    assert all(m.known_customers == m.active_customers + m.inactive_customers for m in months)
    assert sum(m.new_customers for m in months) == last.known_customers


def test_status_history_agrees_with_monthly_transitions(spark, odd):
    months = cr.activity_status_transitions_monthly(spark, odd).collect()
    history = cr.customer_status_history(spark, odd)
    current = {r.customer_status: r["count"] for r in history.where("is_current").groupBy("customer_status").count().collect()}
    assert current.get("Active", 0) == months[-1].active_customers
    assert current.get("Inactive", 0) == months[-1].inactive_customers
    started = {r.valid_from_month: r["count"] for r in history.groupBy("valid_from_month").count().collect()}
    for m in months:
        assert started.get(m.order_month, 0) == m.new_customers + m.lapsed_customers + m.reactivated_customers
