"""Physical plans: built-in expressions only, no all-pairs joins, pruned and filtered scans."""

from __future__ import annotations

import contextlib
import inspect
import io
import re

import pytest

from salesledger.plans import customer_reports, order_reports, sales_reports

REPORTS = {
    name: fn
    for module in (customer_reports, sales_reports, order_reports)
    for name, fn in inspect.getmembers(module, inspect.isfunction)
    if not name.startswith("_")
    and fn.__module__ == module.__name__
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]
}


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_no_python_and_no_cartesian_product(spark, sf0001, name):
    plan = plan_of(REPORTS[name](spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "CartesianProduct"):
        assert node not in plan, f"{name} plans {node}"


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_no_window_over_a_single_partition(spark, sf0001, name):
    plan = plan_of(REPORTS[name](spark, sf0001))
    # A window without partition keys pulls every row into one task.
    for match in re.finditer(r"Window \[.*?windowspecdefinition\(([^)]*)\)", plan):
        spec = match.group(1)
        assert not spec.startswith(("specifiedwindowframe", "unspecifiedframe")), f"{name}: {spec}"


def test_current_address_keeps_one_row_per_customer_before_the_shuffle(spark, sf0001):
    plan = plan_of(customer_reports.current_address(spark, sf0001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("name", ["top_lapsed_customers", "customer_activity"])
def test_top_k_is_taken_per_partition(spark, sf0001, name):
    assert "TakeOrderedAndProject" in plan_of(REPORTS[name](spark, sf0001))


def test_customer_type_filter_reaches_the_scan(spark, sf0001):
    plan = plan_of(customer_reports.customer_overview(spark, sf0001))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(customer_type,I\)", plan)


def test_monthly_sales_reads_only_the_columns_it_needs(spark, sf0001):
    plan = plan_of(sales_reports.monthly_sales(spark, sf0001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    order_scan = next(s for s in schemas if "sales_order_id" in s)
    assert set(re.findall(r"(\w+):", order_scan)) == {
        "sales_order_id", "order_date", "customer_id", "sales_person_id", "territory_id", "total_due"
    }


def test_limits_of_plausible_amounts_are_broadcast(spark, sf0001):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert "SortMergeJoin" not in plan_of(order_reports.implausible_orders(session, sf0001))


def test_status_months_are_sorted_in_tasks_that_are_not_merged(spark, sf0001):
    assert "REPARTITION_BY_NUM" in plan_of(customer_reports.customer_status_history(spark, sf0001))
