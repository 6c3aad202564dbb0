"""Reading the input tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from salesledger.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table does not have the declared columns and types."""


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` under ``tables_dir`` (a Parquet file or folder)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def check_schema(name: str, declared: StructType, found: StructType) -> None:
    """Raise :class:`SchemaMismatch` unless every declared column is stored with its type.

    Extra stored columns are an error too: a reader that silently drops or
    nulls columns would hide an upstream change.
    """
    stored = {f.name: f.dataType for f in found.fields}
    wanted = {f.name: f.dataType for f in declared.fields}
    problems = []
    for col, dtype in wanted.items():
        if col not in stored:
            problems.append(f"missing column {col}")
        elif stored[col] != dtype:
            problems.append(f"{col} is {stored[col].simpleString()}, declared {dtype.simpleString()}")
    problems += [f"undeclared column {col}" for col in stored if col not in wanted]
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


def read_table(spark: SparkSession, tables_dir: str, name: str, *, path: str | None = None) -> DataFrame:
    """Read one table with its declared schema, failing on a mismatch.

    Only the Parquet footers are inspected for the check; the returned
    DataFrame is a lazy scan, so Catalyst still prunes columns and pushes
    filters into it.
    """
    declared = SCHEMAS[name]
    location = path or table_path(tables_dir, name)
    found = spark.read.parquet(location)
    check_schema(name, declared, found.schema)
    return found if found.columns == declared.names else found.select(*declared.names)


class Tables:
    """The input tables of one snapshot, read lazily on first use."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    @classmethod
    def of(cls, spark: SparkSession, tables: str | Tables) -> Tables:
        """The tables of a folder, or those given when they are open already."""
        return tables if isinstance(tables, cls) else cls(spark, tables)

    def open(self, names: Iterable[str]) -> Tables:
        """List the files of the named tables now, so that all later reads see the same ones."""
        for name in names:
            self.table(name)
        return self

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @cached_property
    def countryregion(self) -> DataFrame:
        return self._read("countryregion")

    @cached_property
    def stateprovince(self) -> DataFrame:
        return self._read("stateprovince")

    @cached_property
    def salesterritory(self) -> DataFrame:
        return self._read("salesterritory")

    @cached_property
    def salestaxrate(self) -> DataFrame:
        return self._read("salestaxrate")

    @cached_property
    def customer_account(self) -> DataFrame:
        return self._read("customer_account")

    @cached_property
    def individual(self) -> DataFrame:
        return self._read("individual")

    @cached_property
    def contact(self) -> DataFrame:
        return self._read("contact")

    @cached_property
    def customeraddress(self) -> DataFrame:
        return self._read("customeraddress")

    @cached_property
    def address(self) -> DataFrame:
        return self._read("address")

    @cached_property
    def salesorderheader(self) -> DataFrame:
        return self._read("salesorderheader")

    @cached_property
    def salesorderdetail(self) -> DataFrame:
        return self._read("salesorderdetail")

    @cached_property
    def product(self) -> DataFrame:
        return self._read("product")

    @cached_property
    def productcosthistory(self) -> DataFrame:
        return self._read("productcosthistory")

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)
