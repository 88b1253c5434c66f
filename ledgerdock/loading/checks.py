"""Validate files against their target table schemas before writing any data."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import cache

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when
from pyspark.sql.types import DataType, StringType, StructType

from ledgerdock.functions.conversion import canonical_text, null_if_missing
from ledgerdock.loading.conform import converted
from ledgerdock.loading.outcome import FileOutcome, LoadStatus
from ledgerdock.loading.rules import DEFAULT_RULES, LoadRules
from ledgerdock.runtime.metadata import collect_metadata
from ledgerdock.sources.csv_file import CsvFile
from ledgerdock.sources.csv_scan import CsvScan, FileColumn

SchemaLookup = Callable[[CsvFile], StructType | None]

_EXAMPLE_LENGTH = 80


def check_files(
    scan: CsvScan, get_schema: SchemaLookup, rules: LoadRules = DEFAULT_RULES
) -> list[FileOutcome]:
    """Validate each file's header and then its values, without writing anything."""
    return check_values(scan, check_headers(scan, get_schema, rules), rules)


def check_headers(
    scan: CsvScan, get_schema: SchemaLookup, rules: LoadRules = DEFAULT_RULES
) -> list[FileOutcome]:
    """Validate each file using existing scan metadata, without checking its values."""
    return [_check_file_header(file, get_schema(file), rules) for file in scan.files]


def check_values(
    scan: CsvScan, outcomes: Sequence[FileOutcome], rules: LoadRules = DEFAULT_RULES
) -> list[FileOutcome]:
    """Validate all accepted files in a single pass, rejecting any with an invalid value."""
    if not any(outcome.accepted for outcome in outcomes):
        return list(outcomes)
    # Use explode rather than a filter: predicate pushdown would evaluate the conversion again.
    error_expr = f"struct(line_pos, column_name, column_type, left(field_text, {_EXAMPLE_LENGTH}) text)"
    errors_df = (
        typed_cells(scan, outcomes, rules)
        .selectExpr(
            "file_id", f"explode(if(valid, NULL, array({error_expr}))) AS fault"
        )
        .groupBy("file_id")
        .agg(
            expr("count(DISTINCT fault.line_pos) rows_invalid"),
            F.min("fault").alias("first"),
        )
    )
    errors_by_file = {row.file_id: row for row in collect_metadata(errors_df, "files")}
    return [
        _apply_value_check(o, errors_by_file.get(o.file.file_id)) if o.accepted else o
        for o in outcomes
    ]


def typed_cells(
    scan: CsvScan,
    outcomes: Sequence[FileOutcome],
    rules: LoadRules = DEFAULT_RULES,
    numbered: bool = False,
) -> DataFrame:
    """Return the non-string cells of accepted files, with ``typed_value`` and ``valid`` columns.

    ``typed_value`` is the converted value as a string. Missing values are valid and yield null.
    """
    typed_fields = [
        (outcome.file, field)
        for outcome in outcomes
        if outcome.accepted
        for field in outcome.schema
        if field.dataType != StringType() and field.name in outcome.file.places
    ]
    columns = [
        FileColumn(f, f.places[c.name], c.dataType.simpleString())
        for f, c in typed_fields
    ]
    types = tuple(sorted({field.dataType for _, field in typed_fields}, key=str))
    return (
        scan.cells(columns, numbered)
        .withColumn("present_text", present_text(rules))
        .withColumn("typed_value", _typed_value(types, rules))
        .withColumn("valid", expr("present_text IS NULL OR typed_value IS NOT NULL"))
    )


@cache
def present_text(rules: LoadRules) -> Column:
    """Return a cell's text, or null if its value is missing."""
    return null_if_missing(col("field_text"), rules.missing_tokens)


@cache
def _typed_value(types: tuple[DataType, ...], rules: LoadRules) -> Column:
    value = when(lit(False), "")
    for data_type in types:
        text = canonical_text(converted("present_text", data_type, rules), data_type)
        value = value.when(col("column_type") == data_type.simpleString(), text)
    return value


def _check_file_header(
    file: CsvFile, schema: StructType | None, rules: LoadRules
) -> FileOutcome:
    if not file.readable:
        status = (
            LoadStatus.READ_FAILED if file.storage_failed else LoadStatus.UNREADABLE
        )
        return FileOutcome(file, schema, status, file.defect)
    if schema is None:
        error = f"table {file.table_name} is not declared"
        return FileOutcome(file, schema, LoadStatus.UNKNOWN_TABLE, error)
    unmatched = dict(file.places)
    missing = tuple(name for name in schema.names if unmatched.pop(name, None) is None)
    outcome = FileOutcome(
        file, schema, LoadStatus.ACCEPTED, missing=missing, extra=tuple(unmatched)
    )
    if missing and not rules.fill_missing_columns:
        error = f"the header lacks {', '.join(missing)}"
        return replace(outcome, status=LoadStatus.MISSING_COLUMNS, error=error)
    duplicates = [
        name for index, name in enumerate(file.header) if file.places[name] != index
    ]
    if rules.reject_extra_columns and (unmatched or duplicates):
        error = f"the table has no place for {', '.join([*unmatched, *duplicates])}"
        return replace(outcome, status=LoadStatus.EXTRA_COLUMNS, error=error)
    return outcome


def _apply_value_check(outcome: FileOutcome, errors: Row | None) -> FileOutcome:
    if errors is None:
        return replace(outcome, rows_invalid=0)
    first = errors.first
    error = (
        f"invalid values in {errors.rows_invalid} of {outcome.rows_read} records, "
        f"starting with {first.text!r} as {first.column_type} in {first.column_name}"
    )
    return replace(
        outcome,
        status=LoadStatus.INVALID_VALUES,
        rows_invalid=errors.rows_invalid,
        error=error,
    )
