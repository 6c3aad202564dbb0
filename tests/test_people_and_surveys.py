"""Master records of persons and survey answers, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from salesledger.operators.people import person_map, person_records
from salesledger.plans import jobs
from salesledger.sources import Tables
from tests.test_order_lines import order, table


def contact(number: int, day: int, first: str | None, last: str | None, email: str | None, phone: str | None) -> dict:
    return dict(contact_id=number, first_name=first, last_name=last, email_address=email, phone=phone, modified_date=dt.datetime(2023, 1, day))


def test_each_detail_is_the_newest_known_one(spark):
    contacts = table(spark, "contact", [
        contact(1, 5, " Ann ", "Ode", "ANN@example.com", None),
        contact(2, 9, None, " ", "ann@example.com ", "555-01"),  # the newest, but without names
        contact(3, 5, "Anna", None, None, "555 02"),
        contact(8, 1, "Bo", "Ray", None, None),
    ])
    clusters = spark.createDataFrame([(1, 1), (2, 1), (3, 1)], "contact_id long, cluster_id long")
    accounts = [dict(customer_id=c, contact_id=k) for c, k in [(10, 1), (11, 3), (12, 77), (13, 8)]]
    orders = [order(1, "2023-01-01", "5", customer_id=10), order(2, "2023-02-01", "7.5", customer_id=11), order(3, None, "1", customer_id=11), order(4, "2023-03-01", customer_id=12)]
    people = person_map(contacts, clusters)
    assert {tuple(r) for r in people.collect()} == {(1, 1), (2, 1), (3, 1), (8, 8)}
    found = person_records(contacts, people, table(spark, "individual", accounts), table(spark, "salesorderheader", orders)).collect()
    assert {tuple(r) for r in found} == {
        (1, "Anna", "Ode", "ann@example.com", "55501", 3, 2, 3, Decimal("13.5"), dt.datetime(2023, 2, 1)),
        (8, "Bo", "Ray", None, None, 1, 1, 0, 0, None),
    }


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_every_contact_belongs_to_one_person(spark, folder, request, scratch_dir):
    tables_dir = request.getfixturevalue(folder)
    people = jobs.person_master(spark, tables_dir, scratch_dir).toPandas()
    mapped = spark.read.parquet(f"{scratch_dir}/person_map").toPandas()
    contacts = Tables(spark, tables_dir).contact.count()
    assert people.contacts.sum() == len(mapped) == mapped.contact_id.nunique() == contacts
    assert set(people.person_id) == set(mapped.person_id) and people.person_id.is_unique


def survey(body: str) -> str:
    return f"<IndividualSurvey>{body}</IndividualSurvey>"


READABLE = {
    survey(
        "<Occupation> Clerical &amp; caf&#233; </Occupation><HomeOwnerFlag>1</HomeOwnerFlag><Note seq='1'>a</Note><TotalChildren>2</TotalChildren>"
        "<YearlyIncome>25000-49999</YearlyIncome><Education>High School</Education><TotalPurchaseYTD>-12.5</TotalPurchaseYTD><Note/>"
    ): (Decimal("-12.5"), 25000, 49999, 2, "High School", "Clerical & café", True, 2),
    survey("<TotalChildren>many</TotalChildren><HomeOwnerFlag>yes</HomeOwnerFlag><YearlyIncome>much</YearlyIncome><Education> </Education>"): (None,) * 7 + (0,),
    survey("<Education>first</Education><Education>second</Education><education>x</education><HomeOwnerFlag>0</HomeOwnerFlag>"): (None,) * 4 + ("first", None, False, 0),
    '<?xml version="1.0"?>\n<!-- made up -->' + survey("<Group><Education>deep</Education></Group><Occupation><![CDATA[a<b]]></Occupation>") + " ": (None,) * 5 + ("a<b", None, 0),
    "<IndividualSurvey/>": (None,) * 7 + (0,),
}
UNREADABLE = [
    "", "plain", survey("<Education>x</Education"), survey("<Education>x</education>"), survey("a & b"), "<Other><Education>x</Education></Other>",
    survey("") + "rest", survey("") + survey(""), survey("") + "<a/>", "<a/>" + survey(""), survey("<Education>x</Education>")[:-3], survey("</IndividualSurvey><IndividualSurvey>"),
]


def test_survey_table_has_every_survey(spark, sf001, scratch_dir):
    surveys = Tables(spark, sf001).individual.where("demographics is not null").count()
    found = jobs.customer_survey_table(spark, sf001, scratch_dir)
    assert found.count() + spark.read.parquet(f"{scratch_dir}/customer_survey_quarantine").count() == surveys
    assert found.where("education is null or income_from is null or total_children is null").count() < surveys / 100
