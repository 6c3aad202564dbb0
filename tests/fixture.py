"""A small hand-written snapshot of the ten tables with known report results.

All names, e-mail addresses and amounts are made up for the tests.  Each
customer exercises one rule: an order exactly on the activity cutoff, a
spend that reaches the threshold only after rounding, a newest address in
an unknown province, two equally new addresses, a missing title, a store
customer that still sets the as-of date, customers without orders or
without an address, and an order without a date.
"""

from __future__ import annotations

import copy
import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from salesledger.sources import SCHEMAS

T0 = dt.datetime(2003, 1, 1)


def d(text: str | None) -> dt.datetime | None:
    return None if text is None else dt.datetime.fromisoformat(text)


def base_tables() -> dict[str, list[dict]]:
    countries = [("US", "United States"), ("CA", "Canada"), ("DE", "Germany")]
    provinces = [(1, "Ohio", "US"), (2, "Northern Lakes Territory", "US"), (3, "Utah", "US"), (4, "Ontario", "CA"), (5, "Hessen", "DE")]
    rates = [(1, "5.00"), (1, "7.25"), (2, "7.05"), (4, "0.00")]
    territories = [(1, "East", "US"), (2, "West", "US"), (3, "North", "CA")]
    people = [
        (1, "I", "Dr.", "Ada", "Lane"),
        (2, "I", "", "Ben", "Moss"),
        (3, "I", None, None, "Nash"),
        (4, "I", None, "Dee", "Orr"),
        (5, "S", None, "Eli", "Poe"),
        (6, "I", None, "Fay", "Quin"),
        (7, "I", None, "Gus", "Ray"),
        (8, "I", None, "Hal", "Sims"),
    ]
    addresses = [
        (10, 1, "12 Oak Ave", 2, "2003-06-01"),
        (11, 1, "1 Old Rd", 1, "2003-01-01"),
        (12, 1, "5 Lost Way", 99, "2004-01-01"),
        (20, 2, "3 Elm St", 1, "2003-01-01"),
        (21, 2, "PO Box 7", 4, "2003-01-01"),
        (30, 3, "Marketplace", 1, "2003-01-01"),
        (40, 4, "4 Ring Rd", 5, "2003-01-01"),
        (50, 5, "5 Mill St", 1, "2003-01-01"),
        (60, 6, "6 Mill St", 1, "2003-01-01"),
        (80, 8, "8 Salt Rd", 3, "2003-01-01"),
    ]
    orders = [
        (101, 1, "2003-08-01", 1, 7, "2499.9996"),
        (102, 2, "2003-07-10", 1, 7, "10.20"),
        (103, 2, "2003-07-11", 1, 8, "10.20"),
        (104, 2, "2003-09-05", 1, 7, "20.40"),
        (105, 2, "2003-11-01", 1, None, "10.25"),
        (106, 2, "2003-11-02", 1, None, "10.25"),
        (107, 3, "2003-07-31", 2, None, "3000"),
        (108, 4, "2004-01-15", 3, 9, "9000"),
        (109, 5, "2004-07-31", 2, 9, "100"),
        (110, 7, "2004-01-20", None, 9, "50"),
        (111, 8, None, 3, None, "5"),
    ]
    return {
        "countryregion": [dict(country_region_code=c, name=n, modified_date=T0) for c, n in countries],
        "stateprovince": [
            dict(state_province_id=i, state_province_code=f"P{i}", country_region_code=c,
                 is_only_state_province_flag=False, name=n, territory_id=1, modified_date=T0)
            for i, n, c in provinces
        ],
        "salestaxrate": [
            dict(sales_tax_rate_id=k, state_province_id=p, tax_type=1, tax_rate=Decimal(r), name=f"rate {k}", modified_date=T0)
            for k, (p, r) in enumerate(rates, start=1)
        ],
        "salesterritory": [
            dict(territory_id=i, name=n, country_region_code=c, territory_group="North America", modified_date=T0)
            for i, n, c in territories
        ],
        "customer_account": [
            dict(customer_id=k, territory_id=1, account_number=f"AW{k:08d}", customer_type=t, modified_date=T0)
            for k, t, *_ in people
        ],
        "individual": [dict(customer_id=k, contact_id=k, demographics=None, modified_date=T0) for k, *_ in people],
        "contact": [
            dict(contact_id=k, name_style=False, title=title, first_name=first, middle_name=None, last_name=last,
                 suffix=None, email_address=f"person{k}@example.com", email_promotion=0, phone=f"555-010{k}",
                 modified_date=T0)
            for k, _, title, first, last in people
        ],
        "customeraddress": [
            dict(customer_id=c, address_id=a, address_type="Home", modified_date=T0) for a, c, *_ in addresses
        ],
        "address": [
            dict(address_id=a, address_line1=line, address_line2=None, city=f"City {c}", state_province_id=p,
                 postal_code=f"{a:05d}", modified_date=d(m))
            for a, c, line, p, m in addresses
        ],
        "salesorderheader": [
            dict(sales_order_id=o, revision_number=1, order_date=d(day), status=5, online_order_flag=False,
                 customer_id=c, sales_person_id=sp, territory_id=t, sub_total=Decimal(amount), tax_amt=Decimal(0),
                 freight=Decimal(0), total_due=Decimal(amount), comment=None,
                 modified_date=d(day) or dt.datetime(2004, 8, 1))
            for o, c, day, t, sp, amount in orders
        ],
    }


def variant(changes=None) -> dict[str, list[dict]]:
    """The base snapshot after ``changes(tables)`` edits a deep copy of it in place."""
    tables = copy.deepcopy(base_tables())
    if changes:
        changes(tables)
    return tables


def write_tables(spark: SparkSession, tables: dict[str, list[dict]], folder: str) -> str:
    """Write each table as ``<folder>/<name>.parquet`` with its declared schema."""
    for name, rows in tables.items():
        schema = SCHEMAS[name]
        data = [tuple(r.get(f) for f in schema.fieldNames()) for r in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
