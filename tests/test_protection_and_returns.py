"""Retention, shareable extracts, returns and implausible orders against plain restatements."""

from __future__ import annotations

import hashlib
import hmac
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesledger.operators.orders import current_orders
from salesledger.operators.plausibility import implausible_orders
from salesledger.plans import customer_reports, jobs
from salesledger.sources import Tables
from tests.test_order_lines import  table


def test_purge_removes_only_what_nobody_else_uses(spark, sf001, scratch_dir):
    removed = defaultdict(dict)
    for r in jobs.purge_expired_personal_data(spark, sf001, scratch_dir).collect():
        removed[r.table_name][r.record_id] = r.removed_rows
    t = Tables(spark, sf001)
    last = {r.customer_id: r.d for r in t.salesorderheader.groupBy("customer_id").agg(F.max("order_date").alias("d")).collect()}
    as_of = max(d for d in last.values() if d)
    expired = {c for c, d in last.items() if c is not None and d and (as_of - d).total_seconds() > 1095 * 86400}
    assert expired and removed["individual"]
    for name, record, links in (("individual", "customer_id", None), ("customeraddress", "customer_id", None), ("contact", "contact_id", t.individual), ("address", "address_id", t.customeraddress)):
        rows = Counter(r[0] for r in t.table(name).select(record).collect())
        if links is None:
            gone = expired
        else:
            users = defaultdict(set)
            for customer, key in links.select("customer_id", record).collect():
                users[key].add(customer)
            gone = {key for key, own in users.items() if own <= expired}
        assert removed[name] == {key: n for key, n in rows.items() if key in gone}
        kept = Counter(r[0] for r in spark.read.parquet(f"{scratch_dir}/retained/{name}").select(record).collect())
        assert kept == {key: n for key, n in rows.items() if key not in gone}


def test_extract_has_no_rare_traits(spark, sf001, scratch_dir):
    found = jobs.shareable_customer_extract(spark, sf001, scratch_dir, secret="made up for the test").collect()
    assert min(Counter(tuple(r)[1:] for r in found).values()) >= 10
    people = {r.customer_id: r for r in customer_reports.customer_overview(spark, sf001).collect()}
    keys = {r.customer_key: r.customer_id for r in spark.read.parquet(f"{scratch_dir}/customer_extract_private/keys").collect()}
    counts = spark.read.parquet(f"{scratch_dir}/customer_extract_private/counts").first()
    assert len(keys) == len(found) == len(people) - counts.withheld and counts.customers == len(people)
    for r in found:
        person = people[keys[r.customer_key]]
        assert r.customer_key == hmac.new(b"made up for the test", str(person.customer_id).encode(), hashlib.sha256).hexdigest()
        assert r.country in (None, person.country) and r.state in (None, person.state.rstrip(" ")) and (r.country or not r.state)
        amount = person.total_amount
        assert r.spend_band == (0 if amount < 1 else Decimal(10) ** (len(str(int(amount))) - 1))


@pytest.mark.parametrize("factor", [1_000, 100_000])
def test_slipped_amounts_are_found_and_others_left_alone(spark, sf001, factor):
    orders = current_orders(Tables(spark, sf001).salesorderheader)
    wrong = (F.pmod(F.xxhash64("sales_order_id"), F.lit(200)) == 0) & (F.col("total_due") > 0)
    amount = F.when(wrong, F.col("total_due") * factor).otherwise(F.col("total_due")).cast("decimal(19,4)")
    changed = orders.withColumn("total_due", amount)
    ids = {r[0] for r in orders.where(wrong).select("sales_order_id").collect()}
    found = implausible_orders(changed).collect()
    hits = {r.sales_order_id for r in found}
    assert len(ids) >= 100 and len(hits & ids) >= 0.9 * len(ids)
    assert len(hits - ids) <= 0.005 * orders.count()
    assert all(0 < r.usual_amount < r.total_due for r in found)


