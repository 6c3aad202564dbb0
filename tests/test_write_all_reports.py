"""Writing all reports: each folder holds exactly its report's rows, and a rerun does not double them."""

from __future__ import annotations

import glob
import shutil

from salesledger.plans import customer_reports as cr
from salesledger.plans import jobs
from salesledger.sources import read_table
from salesledger.sources.schemas import REFERENCE_TABLE_NAMES
from tests.comparison import multiset_difference, rows_of


def test_every_folder_holds_its_report_and_reruns_replace(spark, sf0001, scratch_dir):
    first = {r.report_name: r.row_count for r in jobs.write_all_reports(spark, sf0001, scratch_dir).collect()}
    assert set(first) == set(jobs.REPORTS)
    again = {r.report_name: r.row_count for r in jobs.write_all_reports(spark, sf0001, scratch_dir).collect()}
    assert again == first
    for name, report in jobs.REPORTS.items():
        expected = report(spark, sf0001)
        written = spark.read.parquet(f"{scratch_dir}/reports/{name}").select(*expected.columns)
        assert first[name] == expected.count()
        assert multiset_difference(rows_of(written.collect()), rows_of(expected.collect())) == ""


def test_files_arriving_during_the_run_count_in_no_report(spark, sf0001, scratch_dir, monkeypatch):
    names = [*REFERENCE_TABLE_NAMES, "salesorderheader"]
    for name in names:
        read_table(spark, sf0001, name).coalesce(1).write.parquet(f"{scratch_dir}/in/{name}.parquet")
    orders = f"{scratch_dir}/in/salesorderheader.parquet"

    def delivery(spark, tables):
        (part,) = glob.glob(f"{orders}/part-*.parquet")
        shutil.copy(part, f"{orders}/part-later.parquet")
        return cr.top_lapsed_customers(spark, tables)

    expected = rows_of(jobs.REPORTS["monthly_sales"](spark, sf0001).collect())
    monkeypatch.setattr(jobs, "REPORTS", {"first": delivery, "monthly_sales": jobs.REPORTS["monthly_sales"]})
    jobs.write_all_reports(spark, f"{scratch_dir}/in", f"{scratch_dir}/out")
    written = spark.read.parquet(f"{scratch_dir}/out/reports/monthly_sales")
    assert multiset_difference(rows_of(written.collect()), expected) == ""
