"""Strict conversion of string fields to typed values.

Spark's casts are too permissive: ``2024`` and ``2024-02-03 junk`` both parse as dates. Each
conversion therefore validates the format first and returns null for values it cannot convert.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    rpad,
    trim,
    try_to_date,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

# Missing-value markers used by pandas and common spreadsheet exports.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_MANTISSA = r"[+-]?(?:\d++\.?+\d*+|\.\d++)"
_INTEGER = r"\A[+-]?\d++\z"
_PLAIN_NUMBER = rf"\A{_MANTISSA}\z"
_NUMBER = rf"\A{_MANTISSA}(?:[eE][+-]?\d++)?\z"

_YEAR = r"(?!0000)\d{4}"
_TIME = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
_ISO_DATETIME = rf"\A{_YEAR}-\d\d-\d\d(?:[ T]{_TIME})?\z"
_MONTH_FIRST_DATE = rf"\A(\d\d?)/(\d\d?)/({_YEAR})\z"
_COMPACT_DATE = rf"\A({_YEAR})(\d\d)(\d\d)\z"

_MAX_DECIMAL_PLACES = 38


def null_if_missing(field: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Replace values that exactly match one of ``tokens`` with null."""
    return when(~field.isin(*tokens), field)


def convert(
    text: Column, data_type: DataType, date_formats: Sequence[str] = ()
) -> Column:
    """Cast a string column to ``data_type``, returning null for malformed values.

    Decimals are rounded half away from zero and must then fit the target precision. Dates may be
    ``yyyy-MM-dd`` with an optional time, ``M/d/yyyy``, ``yyyyMMdd`` or any of ``date_formats``.
    """
    match data_type:
        case StringType():
            return text
        case DecimalType():
            return _decimal_digits(trim(text)).try_cast(data_type)
        case DateType() | TimestampNTZType():
            return _parse_datetime(trim(text), data_type, date_formats)
        case IntegralType():
            return _null_unless_matches(trim(text), _INTEGER).try_cast(data_type)
        case FractionalType():
            return _null_unless_matches(trim(text), _NUMBER).try_cast(data_type)
        case BooleanType():
            return _null_unless_matches(text, r"\A(?i:true|false)\z").try_cast(
                data_type
            )
    raise TypeError(f"A CSV field cannot be loaded as {data_type.simpleString()}")


def canonical_text(value: Column, data_type: DataType) -> Column:
    """Format a typed value as a canonical string that round-trips through :func:`convert`."""
    text = value.try_cast("string")
    if isinstance(data_type, TimestampNTZType):
        with_decimal_point = when(text.contains("."), text).otherwise(
            concat(text, lit("."))
        )
        return rpad(with_decimal_point, len("yyyy-MM-dd HH:mm:ss.SSSSSS"), "0")
    return text


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return when(text.rlike(pattern), text)


def _decimal_digits(text: Column) -> Column:
    """Validate and normalize a numeric string before casting it to decimal.

    Values such as ``0e99`` or ``1e-999999999`` become ``0``, as the cast would fail on them.
    """
    exponent = regexp_extract(text, "[eE](.+)", 1).try_cast("double")
    rounds_to_zero = text.rlike(r"\A[+-]?[0.]++[eE]") | (
        -exponent > length(text) + _MAX_DECIMAL_PLACES
    )
    scientific = when(rounds_to_zero, "0").when(
        exponent < length(text) + _MAX_DECIMAL_PLACES, text
    )
    return when(text.rlike(_PLAIN_NUMBER), text).when(text.rlike(_NUMBER), scientific)


def _parse_datetime(
    text: Column, data_type: DataType, date_formats: Sequence[str]
) -> Column:
    iso_text = (
        when(text.rlike(_ISO_DATETIME), text)
        .when(
            text.rlike(_MONTH_FIRST_DATE),
            regexp_replace(text, _MONTH_FIRST_DATE, "$3-$1-$2"),
        )
        .when(
            text.rlike(_COMPACT_DATE), regexp_replace(text, _COMPACT_DATE, "$1-$2-$3")
        )
    )
    fallbacks = [try_to_date(text, pattern).cast(data_type) for pattern in date_formats]
    return coalesce(iso_text.try_cast(data_type), *fallbacks)
