"""Mapping from manifest type declarations to Spark data types."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import format_string, lower, regexp_extract, when
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    StringType,
    TimestampNTZType,
)

BARE_NUMERIC = DecimalType(38, 18)

# Manifest syntax for a numeric type with explicit precision and scale.
_SIZED_NUMERIC = r"numeric\(0*(\d+)\s*,\s*0*(\d+)\)"

_DECIMAL = r"decimal\((\d+),(\d+)\)"
_UNPARAMETERIZED_TYPES = {
    "string": StringType(),
    "date": DateType(),
    "timestamp_ntz": TimestampNTZType(),
}


def column_type(declared: Column, bare_numeric: DecimalType = BARE_NUMERIC) -> Column:
    """Map a declared type to a Spark type name using the first matching rule.

    ``DATETIME`` maps to date, and unrecognized types, including ``INT`` and ``DECIMAL(10,2)``, map
    to string. ``NUMERIC`` without both precision and scale defaults to ``bare_numeric``.
    """
    normalized = lower(declared)
    is_numeric = normalized.rlike(r"(?U)\A\s*numeric")
    precision, scale = (
        regexp_extract(normalized, _SIZED_NUMERIC, group) for group in (1, 2)
    )
    return (
        when(
            is_numeric & (precision != ""),
            format_string("decimal(%s,%s)", precision, scale),
        )
        .when(is_numeric, bare_numeric.simpleString())
        .when(normalized.rlike("varchar|text"), "string")
        .when(normalized.contains("date"), "date")
        .when(normalized.contains("timestamp"), "timestamp_ntz")
        .otherwise("string")
    )


def is_invalid_decimal(column: str) -> str:
    """Build a SQL predicate matching types with precision outside 1-38 or scale above precision."""
    precision, scale = (
        f"try_cast(regexp_extract({column}, r'{_DECIMAL}', {group}) AS double)"
        for group in (1, 2)
    )
    return f"{precision} NOT BETWEEN 1 AND 38 OR {scale} > {precision}"


def to_spark_type(type_name: str) -> DataType:
    """Parse a type name returned by :func:`column_type` into a Spark data type."""
    if decimal_match := re.fullmatch(_DECIMAL, type_name):
        return DecimalType(int(decimal_match[1]), int(decimal_match[2]))
    return _UNPARAMETERIZED_TYPES[type_name]
