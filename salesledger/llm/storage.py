"""Intermediate tables that survive the loss of an executor."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from salesledger.sources.storage import ensure_checkpoint_dir

#: Bytes of texts that a task hands to Python at once.
BATCH_BYTES = 4 << 20


def bound_batches(spark: SparkSession) -> None:
    """Limit the bytes of Arrow batches, unless the session has a limit of its own.

    Otherwise Spark counts only rows, and 10,000 long texts fill much memory.
    """
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(setting, "1b") == "1b":  # the answer where nobody has set it
        spark.conf.set(setting, f"{BATCH_BYTES}b")


def shared_path(df: DataFrame, name: str) -> str:
    """A new folder for ``name`` under the session's shared checkpoint folder."""
    return f"{ensure_checkpoint_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder once and read it back.

    Later steps start from the written table, so nothing before it is computed twice
    and a lost executor costs only the tasks it was running.
    """
    path = shared_path(df, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
