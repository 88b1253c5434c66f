"""Warehouse of typed Parquet tables in a single Spark catalog database.

Tables are external and get a unique location each time they are created, so dropping a table only
affects the catalog: old data is neither deleted nor visible in a new table. Each delivery is stored
in its own subdirectory, which distinguishes its rows from identical ones without needing a key.
"""

import hashlib
import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from itertools import pairwise
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, nullif, regexp_extract
from pyspark.sql.types import StructType

from ledgerdock.errors import ConfigurationError, NotLoadedError, VerificationError
from ledgerdock.functions.sql_text import quote_identifier, string_literal
from ledgerdock.runtime.concurrency import map_concurrently
from ledgerdock.runtime.metadata import collect_metadata
from ledgerdock.runtime.session import is_single_machine
from ledgerdock.runtime.storage import Storage, TemporaryFolder
from ledgerdock.runtime.workspace import new_output_path

# The catalog lowercases table names, so the declared name is stored as a table property.
_NAME_PROPERTY = "ledgerdock.name"
_DECLARED_ON_PROPERTY = "ledgerdock.declared_on"
_FOLDER_PROPERTY = "ledgerdock.folder"

_WAREHOUSE_SETTING = "spark.sql.warehouse.dir"

_DELIVERY = "ledgerdock_delivery"
_UNDATED = "undated"

# Prefix for a table's backup while its replacement is created. Never collides with declared tables.
_BACKUP_PREFIX = "_ledgerdock_earlier_"


@dataclass(frozen=True)
class StoredTable:
    """A catalog table. ``folder`` is None for tables created outside ledgerdock."""

    spark: SparkSession
    qualified_name: str
    name: str
    declared_on: date | None
    folder: str | None

    @cached_property
    def schema(self) -> StructType:
        return self.read().schema

    def read(self) -> DataFrame:
        return self.spark.table(self.qualified_name)

    def read_delivery(self, delivery_date: date | None) -> DataFrame:
        """Read the rows loaded from one delivery, scanning only that delivery's files."""
        if not self.folder:
            raise ConfigurationError(
                f"{self.name} has no deliveries, as no load created it."
            )
        path = self._folder_of(delivery_date)
        if not Storage(self.spark, path).exists(path):
            return self.read().limit(0)
        return self.spark.read.schema(self.schema).parquet(
            path, recursiveFileLookup=True
        )

    def count(self) -> int:
        """Return the row count from the Parquet footers, without scanning data."""
        if self.folder and Storage(self.spark, self.folder).is_empty(self.folder):
            return 0
        return self.read().count()

    def append(self, staged: Mapping[str, date | None]) -> tuple[int, list[int]]:
        """Append each staged Parquet directory atomically. ``staged`` maps paths to delivery dates.

        Returns the initial row count and the rows added per directory, all counted in the target
        table. Directories are moved into the table location, so one count before and one after
        cover any number of them. Tables without a ``folder`` fall back to ``insertInto``.
        """
        initial_count = self.count()
        if not self.folder:
            totals = [initial_count, *map(self._count_after_inserting, staged)]
            return initial_count, [
                current - previous for previous, current in pairwise(totals)
            ]
        if not staged:
            return initial_count, []
        storage = Storage(self.spark, self.folder)
        append_id = uuid.uuid4().hex
        for index, (folder, delivery_date) in enumerate(staged.items()):
            storage.rename(
                folder, f"{self._folder_of(delivery_date)}/{append_id}-{index}"
            )
        self.spark.catalog.refreshTable(self.qualified_name)
        index = regexp_extract("file_path", rf"/{append_id}-(\d+)/", 1).try_cast("int")
        table_df = self.read()
        path = table_df.metadataColumn("_metadata")["file_path"]
        file_counts_df = (
            table_df.select(path.alias("file_path")).groupBy("file_path").count()
        )
        counts = dict(
            collect_metadata(file_counts_df.groupBy(index).sum("count"), "files")
        )
        if counts.get(None, 0) != initial_count:
            raise VerificationError(
                f"Another writer changed {self.name} during the load."
            )
        return initial_count, [counts.get(index, 0) for index in range(len(staged))]

    def withdraw(self, delivery_date: date) -> DataFrame:
        """Remove and return exactly the rows loaded from one delivery.

        A single atomic rename archives them next to the table, without rewriting any data.
        This is a no-op if the delivery has no rows.
        """
        if not self.folder:
            raise ConfigurationError(
                f"{self.name} has no deliveries, as no load created it."
            )
        storage = Storage(self.spark, self.folder)
        delivery_path = self._folder_of(delivery_date)
        if not storage.exists(delivery_path):
            return self.read().limit(0)
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        self.spark.catalog.refreshTable(self.qualified_name)
        expected = self.count() - reader.parquet(delivery_path).count()
        archive_path = f"{self.folder}-withdrawn/{delivery_date}-{uuid.uuid4().hex}"
        storage.rename(delivery_path, archive_path)
        self.spark.catalog.refreshTable(self.qualified_name)
        if (actual := self.count()) != expected:
            raise VerificationError(
                f"{self.name} has {actual} rows after the withdrawal, and should have {expected}. "
                f"The withdrawn rows are in {archive_path}."
            )
        return reader.parquet(archive_path)

    def _folder_of(self, delivery_date: date | None) -> str:
        return f"{self.folder}/{_DELIVERY}={delivery_date or _UNDATED}"

    def _count_after_inserting(self, staging_path: str) -> int:
        self.spark.read.parquet(staging_path).write.insertInto(self.qualified_name)
        return self.count()


class Warehouse:
    """A catalog database, created at ``location`` if missing. Assumes one writer per table."""

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = spark
        self.database = database
        if not (
            location
            or is_single_machine(spark)
            or spark.catalog.databaseExists(database)
        ):
            _require_shared_warehouse(spark)
        location_clause = f" LOCATION {string_literal(location)}" if location else ""
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)}{location_clause}"
        )
        db_info = dict(
            spark.sql(f"DESCRIBE DATABASE {quote_identifier(database)}").collect()
        )
        self.location = unquote(db_info["Location"])
        for name in self._catalog_names(f"{_BACKUP_PREFIX}*"):
            self._settle_replacement(name.removeprefix(_BACKUP_PREFIX))

    @classmethod
    def new(cls, spark: SparkSession, label: str) -> "Warehouse":
        """Create an empty, uniquely named warehouse in the shared working directory."""
        return cls(spark, f"{label}_{uuid.uuid4().hex}", new_output_path(spark, label))

    def recreate(
        self, schemas: Mapping[str, StructType], declared_on: date | None = None
    ) -> None:
        """Create or replace the given tables as empty tables, leaving all others untouched."""
        existing = self._catalog_names() & set(map(_to_catalog_name, schemas))
        map_concurrently(self.spark, self._require_external, existing)

        def replace_table(table: str) -> None:
            if _to_catalog_name(table) in existing:
                self.spark.sql(f"DROP TABLE {self._qualified(table)}")
            self._create(table, schemas[table], declared_on, self._new_folder(table))

        map_concurrently(self.spark, replace_table, schemas)

    def rewrite(
        self, table: str, columns: Sequence[Column], declared_on: date | None
    ) -> None:
        """Rewrite a table using the given column expressions, preserving each row's delivery.

        The new data is written and its row count verified before the catalog is updated. If the
        swap fails, the original table is restored immediately or when the warehouse is next opened.
        """
        self._require_external(table)
        source_df = self._describe(table).read()
        folder = self._new_folder(table)
        schema = source_df.select(*columns).schema
        path = source_df.metadataColumn("_metadata")["file_path"]
        delivery = nullif(regexp_extract(path, f"/{_DELIVERY}=([^/]+)/", 1), lit(""))
        new_df = source_df.select(
            *columns, coalesce(delivery, lit(_UNDATED)).alias(_DELIVERY)
        )
        with TemporaryFolder(self.spark, self.location, "rewrite") as staging_dir:
            new_df.write.parquet(f"{staging_dir}/rows", partitionBy=_DELIVERY)
            actual = (
                self.spark.read.schema(schema).parquet(f"{staging_dir}/rows").count()
            )
            if actual != (expected := source_df.count()):
                raise VerificationError(
                    f"{table} has {expected} rows, but {actual} were rewritten."
                )
            Storage(self.spark, folder).rename(f"{staging_dir}/rows", folder)
        try:
            self._rename(self._qualified(table), self._qualified(table, _BACKUP_PREFIX))
            self._create(table, schema, declared_on, folder)
        finally:
            self._settle_replacement(table)

    def has(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self._qualified(table))

    def find(self, name: str) -> StoredTable | None:
        """Look up a table by its case-insensitive catalog name, or return None if not found."""
        return self._describe(name) if self.has(name) else None

    def table(self, name: str) -> StoredTable:
        """Return the table whose declared name matches ``name`` exactly."""
        if (table := self.find(name)) and table.name == name:
            return table
        raise NotLoadedError(
            f"Table {name} is not in {self.database}. Run the load first."
        )

    def read(self, table: str) -> DataFrame:
        return self.table(table).read()

    def tables(self) -> list[StoredTable]:
        return map_concurrently(
            self.spark, self._describe, sorted(self._catalog_names())
        )

    def _settle_replacement(self, table: str) -> None:
        """Drop the backup table if its replacement exists; otherwise restore the backup."""
        backup_name = self._qualified(table, _BACKUP_PREFIX)
        if self.has(table):
            self.spark.sql(f"DROP TABLE IF EXISTS {backup_name}")
        else:
            self._rename(backup_name, self._qualified(table))

    def _rename(self, qualified_name: str, new_name: str) -> None:
        self.spark.sql(f"ALTER TABLE {qualified_name} RENAME TO {new_name}")

    def _catalog_names(self, pattern: str = "*") -> set[str]:
        df = self.spark.sql(
            f"SHOW TABLES IN {quote_identifier(self.database)} LIKE '{pattern}'"
        )
        return {
            row.tableName
            for row in collect_metadata(df, "tables")
            if not row.isTemporary
        }

    def _require_external(self, table: str) -> None:
        if self.spark.catalog.getTable(self._qualified(table)).tableType != "EXTERNAL":
            raise ConfigurationError(
                f"{self._qualified(table)} is not an external table, so dropping it could erase "
                "its data. Drop it yourself or load into another database."
            )

    def _new_folder(self, table: str) -> str:
        return f"{self.location}/{_to_catalog_name(table)}-{uuid.uuid4().hex}"

    def _create(
        self, table: str, schema: StructType, declared_on: date | None, folder: str
    ) -> None:
        Storage(self.spark, folder).make_folder(folder)
        columns_ddl = ", ".join(
            f"{quote_identifier(name)} {field.dataType.simpleString()}"
            for name, field in zip(deduplicate_column_names(schema), schema)
        )
        properties = {
            _NAME_PROPERTY: table,
            _DECLARED_ON_PROPERTY: str(declared_on or ""),
            _FOLDER_PROPERTY: folder,
        }
        props_ddl = ", ".join(
            f"'{key}' = {string_literal(properties[key])}" for key in properties
        )
        self.spark.sql(
            f"CREATE TABLE {self._qualified(table)} ({columns_ddl}) USING parquet "
            f"OPTIONS (recursiveFileLookup true) LOCATION {string_literal(folder)} "
            f"TBLPROPERTIES ({props_ddl})"
        )

    def _describe(self, table: str) -> StoredTable:
        qualified_name = self._qualified(table)
        properties = dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {qualified_name}").collect()
        )
        declared_on = properties.get(_DECLARED_ON_PROPERTY)
        return StoredTable(
            self.spark,
            qualified_name,
            properties.get(_NAME_PROPERTY, table),
            date.fromisoformat(declared_on) if declared_on else None,
            properties.get(_FOLDER_PROPERTY),
        )

    def _qualified(self, table: str, prefix: str = "") -> str:
        return f"{quote_identifier(self.database)}.{quote_identifier(prefix + _to_catalog_name(table))}"


def deduplicate_column_names(schema: StructType) -> list[str]:
    """Suffix empty or duplicate column names with their 1-based position.

    Names are compared case-insensitively, as Spark cannot store columns that differ only in case.
    """
    unique_names: dict[str, str] = {}
    for position, name in enumerate(schema.names, start=1):
        while not name or name.lower() in unique_names:
            name = f"{name}_{position}"
        unique_names[name.lower()] = name
    return list(unique_names.values())


def _require_shared_warehouse(spark: SparkSession) -> None:
    """Reject Spark's default warehouse directory, which is local to the submitting machine."""
    if re.fullmatch(r"file:.*/spark-warehouse/?", spark.conf.get(_WAREHOUSE_SETTING)):
        raise ConfigurationError(
            f"Give the warehouse a location, or set {_WAREHOUSE_SETTING} to a folder that every "
            "executor can reach."
        )


def _to_catalog_name(table: str) -> str:
    """Return the lowercased name if valid in the catalog, or else a slug with a hash suffix."""
    if re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_]{0,99}", table):
        return table.lower()
    slug = re.sub(r"[^a-z0-9]+", "_", table.lower())[:60]
    return f"t_{slug}_{hashlib.sha256(table.encode()).hexdigest()[:16]}"
