"""Conform records from files with different headers to a single target schema."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, StructType

from ledgerdock.functions.conversion import convert
from ledgerdock.functions.sql_text import quote_identifier
from ledgerdock.loading.rules import DEFAULT_RULES, LoadRules
from ledgerdock.sources.csv_file import CsvFile
from ledgerdock.sources.csv_scan import CsvScan


def conformed_records(
    scan: CsvScan,
    files: Sequence[CsvFile],
    schema: StructType,
    rules: LoadRules = DEFAULT_RULES,
    numbered: bool = False,
) -> DataFrame:
    """Return the files' records with ``text_<n>`` and ``value_<n>`` for each schema column.

    Columns are matched by name, so source column order and extra columns are ignored. Output names
    are positional because declared names can be arbitrary strings; use :func:`aliased_value_exprs`
    to restore them.
    """
    text_aliases = {name: f"text_{index}" for index, name in enumerate(schema.names)}
    value_exprs = {
        f"value_{index}": converted(f"text_{index}", field.dataType, rules)
        for index, field in enumerate(schema)
    }
    return scan.columns(
        files, text_aliases, rules.missing_tokens, numbered
    ).withColumns(value_exprs)


def aliased_value_exprs(names: Sequence[str]) -> list[str]:
    """Build SQL expressions that alias the conformed ``value_<n>`` columns to ``names``."""
    return [
        f"value_{index} AS {quote_identifier(name)}" for index, name in enumerate(names)
    ]


def is_invalid(index: int) -> str:
    """Build a SQL predicate that detects a failed conversion in the column at ``index``."""
    return f"(text_{index} IS NOT NULL AND value_{index} IS NULL)"


@cache
def converted(column: str, data_type: DataType, rules: LoadRules) -> Column:
    """Convert a string column to ``data_type``. Cached because loads reuse the same expressions."""
    return convert(col(column), data_type, rules.date_formats)
