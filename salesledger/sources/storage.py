"""Where jobs write their tables and checkpoints.

Jobs never invent machine-local scratch paths.  Output goes under the folder
named by the session setting ``spark.salesledger.output.dir`` or, when that
is unset, under Spark's warehouse directory.  On a cluster that must be a folder that all
machines share.  Spark's default warehouse, a folder below the working directory, serves
where it is shared too.  Iterative jobs cut their lineage with reliable checkpoints in the
session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import re
import tempfile
from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import SparkSession

OUTPUT_DIR_SETTING = "spark.salesledger.output.dir"


class NoSharedFolder(ValueError):
    """No folder is set that all machines of the cluster share."""


@lru_cache(maxsize=8)
def seen_by_tasks(spark: SparkSession, folder: str) -> bool:
    """Whether the tasks of ``spark`` see a file that this process makes in ``folder``."""
    os.makedirs(folder, exist_ok=True)
    tasks = spark.sparkContext.defaultParallelism
    with tempfile.NamedTemporaryFile(prefix=".shared-", dir=folder) as made:
        name = made.name
        return all(spark.sparkContext.parallelize(range(tasks), tasks).map(lambda _: os.path.exists(name)).collect())


def shared_warehouse(warehouse: str, master: str, is_shared: Callable[[str], bool] = lambda folder: False) -> str:
    """The warehouse folder, refused when it is Spark's default, ``master`` a cluster and the folder not shared."""
    default = f"{os.getcwd()}/spark-warehouse"
    if not master.startswith("local") and re.sub("^file:/+", "/", warehouse).rstrip("/") == default and not is_shared(default):
        raise NoSharedFolder(f"set {OUTPUT_DIR_SETTING} or spark.sql.warehouse.dir to a folder that all machines share")
    return warehouse.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Root folder for tables written by the jobs of this library."""
    root = spark.conf.get(OUTPUT_DIR_SETTING, None)
    if not root:
        warehouse, master = spark.conf.get("spark.sql.warehouse.dir"), spark.sparkContext.master
        root = shared_warehouse(warehouse, master, lambda folder: seen_by_tasks(spark, folder)) + "/salesledger"
    return root.rstrip("/")


def output_path(spark: SparkSession, name: str, output_dir: str | None = None) -> str:
    """Folder of the output table ``name``."""
    return f"{(output_dir or output_root(spark)).rstrip('/')}/{name}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; one under the output root is set only when none is."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    named = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    folder = named or output_root(spark) + "/_checkpoints"
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir()

