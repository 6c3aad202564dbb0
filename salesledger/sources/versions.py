"""Tables that keep the versions of each row and are read as the latest version per key.

A write only appends the rows that changed.  Nothing stored is replaced, so a write
that stops half-way loses nothing: repeating it appends the same versions again, and
a reader takes one row per key however many copies there are.

The versions lie in one folder per generation.  :func:`start_generation` writes a new
folder, and readers and writers turn to it only once the small ``generations`` table
names it.  Former folders stay as they are; the table's owner may remove them when no
job reads them any more.  A table has one writer at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesledger.sources.schemas import schema_of
from salesledger.sources.writes import overwrite_partitions, read_or_empty

GENERATIONS_SCHEMA = schema_of("generation bigint, folder string")


def _generation(spark: SparkSession, path: str) -> tuple[int, str]:
    """Number and folder name of the generation in use."""
    named = read_or_empty(spark, f"{path}/generations", GENERATIONS_SCHEMA).orderBy(F.desc("generation")).first()
    return (named["generation"], named["folder"]) if named else (0, "versions")


def stored_versions(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All versions in the generation in use, repeats included."""
    return read_or_empty(spark, f"{path}/{_generation(spark, path)[1]}", schema)


def latest_versions(versions: DataFrame, key: str | list[str], version: str) -> DataFrame:
    """The row with the highest ``version`` of each key; NULL is a key like any other."""
    w = Window.partitionBy(key).orderBy(F.col(version).desc())
    return versions.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def append_versions(changed: DataFrame, path: str, *partition_by: str) -> None:
    """Add the changed rows, gathered into few files."""
    folder = _generation(changed.sparkSession, path)[1]
    changed.hint("rebalance", *partition_by).write.mode("append").partitionBy(*partition_by).parquet(f"{path}/{folder}")


def replace_partitions(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Replace the partitions present in ``rows`` in the generation in use; the others stay."""
    overwrite_partitions(rows, f"{path}/{_generation(rows.sparkSession, path)[1]}", partition_by)


def start_generation(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Make ``rows`` the whole content of the table, in a new folder.

    Given the table's own latest rows, this folds its versions into one per key.
    """
    spark = rows.sparkSession
    generation, _ = _generation(spark, path)
    folder = f"versions-{uuid.uuid4().hex}"
    if partition_by:
        rows = rows.hint("rebalance", *partition_by)
    rows.write.partitionBy(*partition_by).parquet(f"{path}/{folder}")
    named = spark.createDataFrame([(generation + 1, folder)], GENERATIONS_SCHEMA)
    named.coalesce(1).write.mode("append").parquet(f"{path}/generations")
