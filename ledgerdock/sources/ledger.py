"""Schemas and readers for the six tables of a bank's ledger.

No table has a primary key: any value may be null, any row may be duplicated and any GUID reference
may be orphaned. A positive transaction amount (a credit) increases a checking balance and reduces
a loan's debt.
"""

from collections.abc import Callable
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    StringType,
    StructField,
    StructType,
)

from ledgerdock.errors import NotLoadedError
from ledgerdock.functions.money import MONEY
from ledgerdock.runtime.storage import Storage


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


_TEXT, _DAY = StringType(), DateType()

LEDGER_SCHEMAS = {
    "members": _build_schema(
        member_guid=_TEXT, first_name=_TEXT, last_name=_TEXT, dob=_DAY
    ),
    "accounts": _build_schema(
        account_guid=_TEXT, member_guid=_TEXT, creation_date=_DAY
    ),
    "checking": _build_schema(account_guid=_TEXT, starting_balance=MONEY),
    "loans": _build_schema(account_guid=_TEXT, starting_debt=MONEY),
    "ledger_transactions": _build_schema(
        account_guid=_TEXT, transaction_amount=MONEY, post_date=_DAY
    ),
    "custom_fields": _build_schema(
        custom_guid=_TEXT,
        custom_date=_DAY,
        custom_text=_TEXT,
        custom_numeric=DecimalType(38, 4),
    ),
}

# Deliveries use uppercase names for the same tables and columns.
DELIVERED_NAMES = {
    table: table.removeprefix("ledger_").upper() for table in LEDGER_SCHEMAS
}
DELIVERED_SCHEMAS = {
    DELIVERED_NAMES[table]: _build_schema(
        **{field.name.upper(): field.dataType for field in schema}
    )
    for table, schema in LEDGER_SCHEMAS.items()
}


class TableStore(Protocol):
    """A storage backend that holds loaded tables under their delivered names."""

    def read(self, table: str) -> DataFrame:
        """Read the table, or raise :class:`NotLoadedError` if it does not exist."""


class Ledger:
    """The ledger tables, each loaded lazily on first access."""

    def __init__(self, read_table: Callable[[str], DataFrame]):
        self.table = read_table

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> "Ledger":
        """Create a ledger that reads each table from ``<data_dir>/<table>.parquet``."""

        def read_table(table: str) -> DataFrame:
            path = f"{data_dir}/{table}.parquet"
            if not Storage(spark, path).exists(path):
                raise NotLoadedError(
                    f"Table {table} is not in {data_dir}. Run the load first."
                )
            return spark.read.schema(LEDGER_SCHEMAS[table]).parquet(path)

        return cls(read_table)

    @classmethod
    def in_store(cls, store: TableStore) -> "Ledger":
        """Create a ledger over a warehouse or database, with the ledger columns that were loaded."""

        def read_table(table: str) -> DataFrame:
            df = store.read(DELIVERED_NAMES[table])
            available_columns = [
                name
                for name in LEDGER_SCHEMAS[table].names
                if name.upper() in df.columns
            ]
            return df.select(*map(str.upper, available_columns)).toDF(
                *available_columns
            )

        return cls(read_table)

    def all_tables(self) -> dict[str, DataFrame]:
        return {table: self.table(table) for table in LEDGER_SCHEMAS}

    def as_delivered(self, *tables: str) -> dict[str, DataFrame]:
        """Return the given tables (all by default) with their delivered table and column names."""
        dfs = {
            DELIVERED_NAMES[table]: self.table(table)
            for table in tables or LEDGER_SCHEMAS
        }
        return {name: df.toDF(*map(str.upper, df.columns)) for name, df in dfs.items()}

    @cached_property
    def members(self) -> DataFrame:
        return self.table("members")

    @cached_property
    def accounts(self) -> DataFrame:
        return self.table("accounts")

    @cached_property
    def checking(self) -> DataFrame:
        return self.table("checking")

    @cached_property
    def loans(self) -> DataFrame:
        return self.table("loans")

    @cached_property
    def transactions(self) -> DataFrame:
        return self.table("ledger_transactions")

    @cached_property
    def custom_fields(self) -> DataFrame:
        return self.table("custom_fields")
