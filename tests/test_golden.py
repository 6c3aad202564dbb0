"""Reports over the hand-written snapshot, checked against results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from salesledger.plans import customer_reports as cr
from salesledger.plans import sales_reports as sr
from tests.fixture import variant, write_tables


@pytest.fixture(scope="module")
def base_dir(spark, tmp_path_factory):
    return write_tables(spark, variant(), str(tmp_path_factory.mktemp("golden")))


def build(spark, scratch_dir, changes):
    return write_tables(spark, variant(changes), scratch_dir)


def test_customer_overview_rows_and_order(spark, base_dir):
    rows = cr.customer_overview(spark, base_dir).collect()
    assert [r.customer_id for r in rows] == [4, 3, 1, 2, 8]
    by_id = {r.customer_id: r for r in rows}
    assert by_id[1].total_amount == Decimal("2500.000")
    assert by_id[1].state == "Northern Lakes Terri"
    assert by_id[1].address_line1 == "12 Oak Ave"
    assert by_id[1].addressing_title == "Dr. Lane"
    assert by_id[2].address_line1 == "PO Box 7"
    assert by_id[2].state == "Ontario".ljust(20)
    assert by_id[2].country == "Canada"
    assert by_id[2].addressing_title == "Dear Moss"
    assert by_id[2].number_orders == 5 and by_id[2].total_amount == Decimal("61.300")
    assert by_id[3].full_name is None and by_id[3].addressing_title == "Dear Nash"
    assert by_id[4].state == "Hessen".ljust(20) and by_id[4].full_name == "Dee Orr"
    assert by_id[8].date_last_order is None and by_id[8].address_line2 == ""


def test_as_of_and_cutoff_cross_a_leap_day(spark, base_dir):
    row = cr.as_of_date(spark, base_dir).collect()[0]
    assert row.as_of == dt.datetime(2004, 7, 31)
    assert row.cutoff == dt.datetime(2003, 8, 1)


def test_top_lapsed_and_activity(spark, base_dir):
    assert [r.customer_id for r in cr.top_lapsed_customers(spark, base_dir).collect()] == [3]
    rows = cr.customer_activity(spark, base_dir).collect()
    assert [(r.customer_id, r.customer_status) for r in rows] == [
        (8, "Inactive"),
        (4, "Active"),
        (3, "Inactive"),
        (2, "Active"),
        (1, "Active"),
    ]


def test_active_high_value_customers(spark, base_dir):
    rows = cr.active_high_value_customers(spark, base_dir).collect()
    assert [(r.customer_id, r.address_no, r.address_street) for r in rows] == [(2, "PO", "Box 7"), (1, "12", "Oak Ave")]
    assert "address_line1" not in rows[0].asDict() and "customer_status" not in rows[0].asDict()


def test_country_tax_profile(spark, base_dir):
    got = {r.country_region_code: (r.mean_tax_rate, r.perc_provinces_w_tax) for r in sr.country_tax_profile(spark, base_dir).collect()}
    assert got == {"US": (7.2, 0.67), "CA": (0.0, 1.0), "DE": (None, 0.0)}


EXPECTED_MONTHS = {
    ("2003-07", "US", "East"): (2, 1, 2, 20, 20, 1, 3),
    ("2003-08", "US", "East"): (1, 1, 1, 2500, 2520, 3, 1),
    ("2003-09", "US", "East"): (1, 1, 1, 20, 2540, 3, 3),
    ("2003-11", "US", "East"): (2, 1, 0, 21, 2561, 1, 2),
    ("2003-07", "US", "West"): (1, 1, 0, 3000, 3000, 1, 1),
    ("2004-07", "US", "West"): (1, 1, 1, 100, 3100, 1, 2),
    (None, "CA", "North"): (1, 1, 0, 5, 5, 1, None),
    ("2004-01", "CA", "North"): (1, 1, 1, 9000, 9005, 1, None),
}


def test_monthly_reports(spark, base_dir):
    ranked = sr.ranked_monthly_sales(spark, base_dir).collect()
    got = {
        (r.order_month, r.country_region_code, r.region): (
            r.number_orders,
            r.number_customers,
            r.number_salespersons,
            r.total_amount,
            r.cumulative_total_with_tax,
            r.country_sales_rank,
        )
        for r in ranked
    }
    assert got == {k: v[:6] for k, v in EXPECTED_MONTHS.items()}


def test_monthly_sales_with_tax(spark, base_dir):
    rows = sr.monthly_sales_with_tax(spark, base_dir).collect()
    expected = sorted(((k, v) for k, v in EXPECTED_MONTHS.items() if k[1] == "US"), key=lambda kv: (kv[0][2], kv[0][0]))
    assert [(r.order_month, r.region) for r in rows] == [
        ("2003-07", "East"), ("2003-07", "West"), ("2003-08", "East"), ("2003-09", "East"), ("2003-11", "East"), ("2004-07", "West")
    ]
    for r in rows:
        assert (r.mean_tax_rate, r.perc_provinces_w_tax) == (7.2, 0.67)
        assert r.country_sales_rank == EXPECTED_MONTHS[(r.order_month, "US", r.region)][6]
    assert len(expected) == 6


def test_repeated_order_counts_twice_in_spend_once_in_orders(spark, scratch_dir):
    folder = build(spark, scratch_dir, lambda t: t["salesorderheader"].append(dict(t["salesorderheader"][6])))
    stats = {r.customer_id: r for r in cr.customer_order_stats(spark, folder).collect()}
    assert stats[3].number_orders == 2 and stats[3].total_amount == Decimal("6000.000")
    west = [r for r in sr.monthly_sales(spark, folder).collect() if (r.order_month, r.region) == ("2003-07", "West")][0]
    assert west.number_orders == 1 and west.total_amount == 6000


def test_removing_an_order_drops_customer_from_high_value(spark, scratch_dir):
    folder = build(spark, scratch_dir, lambda t: t["salesorderheader"].pop(5))
    assert [r.customer_id for r in cr.active_high_value_customers(spark, folder).collect()] == [1]


def test_space_title_counts_as_a_title(spark, scratch_dir):
    def change(t):
        t["contact"][3]["title"] = " "

    folder = build(spark, scratch_dir, change)
    rows = {r.customer_id: r for r in cr.customer_overview(spark, folder).collect()}
    assert rows[4].addressing_title == "  Orr"


def test_top_lapsed_tie_goes_to_lower_id(spark, scratch_dir):
    def change(t):
        o = t["salesorderheader"][10]
        o.update(order_date=dt.datetime(2003, 1, 1), total_due=Decimal("3000"), sub_total=Decimal("3000"))

    folder = build(spark, scratch_dir, change)
    assert [r.customer_id for r in cr.top_lapsed_customers(spark, folder, n=1).collect()] == [3]


def test_same_territory_name_merges(spark, scratch_dir):
    def change(t):
        t["salesterritory"][1]["name"] = "East"

    folder = build(spark, scratch_dir, change)
    row = [r for r in sr.monthly_sales(spark, folder).collect() if (r.order_month, r.region) == ("2003-07", "East")][0]
    assert row.number_orders == 3 and row.total_amount == 3020


def test_country_without_provinces_gets_null_tax(spark, scratch_dir):
    def change(t):
        t["stateprovince"] = [p for p in t["stateprovince"] if p["country_region_code"] != "US"]

    folder = build(spark, scratch_dir, change)
    rows = sr.monthly_sales_with_tax(spark, folder).collect()
    assert len(rows) == 6 and all(r.mean_tax_rate is None and r.perc_provinces_w_tax is None for r in rows)


def test_time_of_day_moves_the_cutoff(spark, scratch_dir):
    def change(t):
        t["salesorderheader"][8]["order_date"] = dt.datetime(2004, 7, 31, 12, 0)

    folder = build(spark, scratch_dir, change)
    status = {r.customer_id: r.customer_status for r in cr.customer_activity(spark, folder).collect()}
    assert status[1] == "Inactive"


def test_large_amount_does_not_overflow(spark, scratch_dir):
    def change(t):
        t["salesorderheader"][8].update(total_due=Decimal("3000000000"), sub_total=Decimal("3000000000"))

    folder = build(spark, scratch_dir, change)
    row = [r for r in sr.monthly_sales(spark, folder).collect() if r.order_month == "2004-07"][0]
    assert row.total_amount == 3_000_000_000


def test_split_street_address_edge_lines(spark, scratch_dir):
    def change(t):
        for a, line in zip(t["address"][:4], ["Marketplace", "", None, " 7 Lead St"]):
            a["address_line1"] = line

    folder = build(spark, scratch_dir, change)
    got = {r.address_id: (r.address_no, r.address_street) for r in cr.split_street_address(spark, folder).collect()}
    assert got[10] == ("Marketplace", "Marketplace")
    assert got[11] == ("", "")
    assert got[12] == (None, None)
    assert got[20] == ("", "7 Lead St")


def test_no_orders_gives_empty_reports_with_schema(spark, scratch_dir):
    def change(t):
        t["salesorderheader"] = []

    folder = build(spark, scratch_dir, change)
    for report, width in [
        (cr.customer_overview, 17),
        (cr.top_lapsed_customers, 17),
        (cr.customer_activity, 18),
        (cr.active_high_value_customers, 18),
        (sr.monthly_sales, 7),
        (sr.cumulative_monthly_sales, 8),
        (sr.ranked_monthly_sales, 9),
        (sr.monthly_sales_with_tax, 11),
    ]:
        df = report(spark, folder)
        assert df.count() == 0 and len(df.columns) == width
    assert cr.as_of_date(spark, folder).collect()[0].as_of is None
