"""Migrate stored tables to the schemas in a new manifest, preserving all rows.

Migration reads only the stored rows, never the source files. Each changed table is rewritten in a
single pass without a shuffle. Tables with unchanged schemas are skipped.
"""

from pyspark.sql import Column
from pyspark.sql.functions import count_if, lit
from pyspark.sql.types import StructField, StructType

from ledgerdock.errors import MigrationError
from ledgerdock.functions.conversion import canonical_text, convert
from ledgerdock.functions.sql_text import column_named
from ledgerdock.loading.rules import DEFAULT_RULES, LoadRules
from ledgerdock.runtime.concurrency import map_concurrently
from ledgerdock.sources.manifest import Manifest
from ledgerdock.sources.warehouse import StoredTable, Warehouse


def migrate(
    warehouse: Warehouse, manifest: Manifest, rules: LoadRules = DEFAULT_RULES
) -> None:
    """Create the manifest's new tables, and add, drop, reorder and cast columns in existing ones.

    Columns are matched by exact name, and added columns are null in existing rows. Type changes
    convert values from their string form, as a load would. All tables are validated first, so a
    failed conversion raises ``MigrationError`` before anything is modified. Tables not in the
    manifest are left unchanged. Table names are case-insensitive.
    """
    manifest.require_usable()
    spark, schemas = warehouse.spark, manifest.tables
    stored_tables = dict(zip(schemas, map_concurrently(spark, warehouse.find, schemas)))
    changed_names = [
        name
        for name, table in stored_tables.items()
        if table
        and (table.name, _column_signature(table.schema))
        != (name, _column_signature(schemas[name]))
    ]

    def validate_table(name: str) -> None:
        _require_convertible(stored_tables[name], schemas[name], rules)

    def rewrite_table(name: str) -> None:
        cols = [
            _migrated_value(stored_tables[name], f, rules).alias(f.name)
            for f in schemas[name]
        ]
        warehouse.rewrite(name, cols, manifest.folder_date)

    map_concurrently(spark, validate_table, changed_names)
    map_concurrently(spark, rewrite_table, changed_names)
    new_tables = {
        name: schemas[name] for name, table in stored_tables.items() if table is None
    }
    warehouse.recreate(new_tables, manifest.folder_date)


def _column_signature(schema: StructType) -> list[tuple]:
    return [(field.name, field.dataType) for field in schema]


def _migrated_value(table: StoredTable, field: StructField, rules: LoadRules) -> Column:
    """Build the expression that populates a target column from the stored table."""
    if field.name not in table.schema.names:
        return lit(None).cast(field.dataType)
    value = column_named(field.name)
    stored_type = table.schema[field.name].dataType
    if stored_type == field.dataType:
        return value
    return convert(
        canonical_text(value, stored_type), field.dataType, rules.date_formats
    )


def _require_convertible(
    table: StoredTable, schema: StructType, rules: LoadRules
) -> None:
    stored_types = dict(_column_signature(table.schema))
    retyped_fields = [
        f for f in schema if stored_types.get(f.name, f.dataType) != f.dataType
    ]
    if not retyped_fields:
        return
    failure_conditions = (
        column_named(f.name).isNotNull() & _migrated_value(table, f, rules).isNull()
        for f in retyped_fields
    )
    failure_counts = table.read().agg(*map(count_if, failure_conditions)).first()
    errors = [
        f"{count} of {field.name} to {field.dataType.simpleString()}"
        for field, count in zip(retyped_fields, failure_counts)
        if count
    ]
    if errors:
        raise MigrationError(
            f"Table {table.name} has values that cannot be converted: {', '.join(errors)}. "
            "No table was changed."
        )
