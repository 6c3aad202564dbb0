"""Reading and writing tables: declared schemas, shared folders and the number of files."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from salesledger.plans import jobs
from salesledger.sources import SchemaMismatch, read_table
from salesledger.sources.storage import OUTPUT_DIR_SETTING, NoSharedFolder, output_root, seen_by_tasks, shared_warehouse


@pytest.mark.parametrize(
    ("change", "problem"),
    [
        (lambda t: t.drop("name"), "missing column name"),
        (lambda t: t.withColumn("territory_id", F.col("territory_id").cast("string")), "territory_id is string"),
        (lambda t: t.withColumn("manager", F.lit(1)), "undeclared column manager"),
    ],
)
def test_changed_columns_are_refused(spark, sf0001, scratch_dir, change, problem):
    change(read_table(spark, sf0001, "salesterritory")).write.parquet(f"{scratch_dir}/salesterritory.parquet")
    with pytest.raises(SchemaMismatch, match=problem):
        read_table(spark, scratch_dir, "salesterritory")


def test_orders_table_has_one_file_a_month(spark, sf0001, scratch_dir):
    jobs.load_sales_orders(spark, sf0001, scratch_dir)
    months = glob.glob(f"{scratch_dir}/{jobs.ORDERS_TABLE}/order_month=*")
    assert months
    assert all(len(glob.glob(f"{month}/*.parquet")) == 1 for month in months)


def test_default_warehouse_is_refused_on_a_cluster():
    default = f"file:{os.getcwd()}/spark-warehouse"
    assert shared_warehouse(default, "local[4]") == default
    assert shared_warehouse("hdfs://store/warehouse/", "yarn") == "hdfs://store/warehouse"
    with pytest.raises(NoSharedFolder, match=r"spark\.salesledger\.output\.dir"):
        shared_warehouse(default, "yarn")


def test_default_warehouse_serves_a_cluster_that_shares_it(spark, monkeypatch, scratch_dir):
    session = spark.newSession()
    session.conf.unset(OUTPUT_DIR_SETTING)
    monkeypatch.setattr(session.sparkContext, "master", "spark://host:7077")
    monkeypatch.chdir(scratch_dir)
    settings = {"spark.sql.warehouse.dir": f"file:{scratch_dir}/spark-warehouse"}
    monkeypatch.setattr(type(session.conf), "get", lambda _, key, default=None: settings.get(key, default))
    assert output_root(session) == f"file:{scratch_dir}/spark-warehouse/salesledger"
    assert seen_by_tasks(session, scratch_dir)
    assert os.listdir(f"{scratch_dir}/spark-warehouse") == []
