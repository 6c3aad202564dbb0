"""On a cluster whose machines share Spark's default warehouse, jobs write their tables there."""

from __future__ import annotations

import os

import pytest

from salesledger.plans import jobs


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (jobs.customer_profile_table, "customer_profile"),
        (jobs.lapse_training_table, "lapse_training"),
        (jobs.invalid_sales_orders, "sales_orders_quarantine"),
        (jobs.customer_survey_table, "customer_survey"),
        (jobs.load_reference_tables, "salesterritory"),
        (jobs.load_sales_orders, "sales_orders"),
        (jobs.person_master, "person_master"),
        (jobs.product_recommendations, "product_recommendations"),
        (jobs.sales_line_fact, "sales_line_fact"),
        (jobs.purge_expired_personal_data, "retained/individual"),
        (jobs.shareable_customer_extract, "customer_extract"),
        (jobs.write_all_reports, "reports/monthly_sales"),
    ],
)
def test_job_writes_to_the_shared_warehouse(cluster, sf0001, scratch_dir, job, table):
    assert job(cluster, sf0001).columns
    folder = f"{scratch_dir}/spark-warehouse/salesledger/{table}"
    assert os.path.exists(f"{folder}/_SUCCESS")
    assert cluster.read.parquet(folder).count() > 0
