"""Column expressions for parsing raw lines and rows of delivered CSV files.

Fields are comma-delimited. A field that starts with a double quote extends to the closing quote and
may contain commas, line breaks and doubled quotes. Quotes elsewhere and backslashes are literal
characters. Whitespace is preserved, except that manifests skip leading spaces in each field.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substr,
    transform,
    when,
)

QUOTE = '"'
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Possessive quantifiers prevent backtracking, keeping matching linear and avoiding stack overflows.
_QUOTED_PATTERN = '"(?:[^"]++|"")*+"'
_SIMPLE_FIELD_PATTERN = '(?:"[^",]*+"|[^",]*+)'
_SIMPLE_ROW_PATTERN = rf"\A{_SIMPLE_FIELD_PATTERN}(?:,{_SIMPLE_FIELD_PATTERN})*+\z"


@dataclass(frozen=True)
class Dialect:
    """Rules for splitting CSV text into fields."""

    skip_leading_spaces: bool = False

    @property
    def _padding(self) -> str:
        return " *+" if self.skip_leading_spaces else ""

    def outline(self, text: Column) -> Column:
        """Mask each complete quoted field so that the remaining commas are delimiters."""
        masked = regexp_replace(text, rf"(\A|,){self._padding}{_QUOTED_PATTERN}", "$1_")
        return when(text.contains(QUOTE), masked).otherwise(text)

    def ends_in_quotes(self, masked_text: Column) -> Column:
        """Check whether text masked by :meth:`outline` has an unterminated quoted field."""
        return masked_text.contains(QUOTE) & masked_text.rlike(
            rf'(?:\A|,){self._padding}"'
        )

    def fields(self, row: Column) -> Column:
        """Split a complete row into an array of unquoted fields."""
        pattern = rf"\G{self._padding}((?:{_QUOTED_PATTERN})?+[^,]*+),"
        raw_fields = regexp_extract_all(concat(row, lit(",")), lit(pattern))
        fields = transform(raw_fields, _unquote)
        if self.skip_leading_spaces:
            return fields
        return (
            when(~row.contains(QUOTE), split(row, ","))
            .when(row.rlike(_SIMPLE_ROW_PATTERN), split(replace(row, lit(QUOTE)), ","))
            .otherwise(fields)
        )


DATA_DIALECT = Dialect()
MANIFEST_DIALECT = Dialect(skip_leading_spaces=True)


def field_count(masked_text: Column) -> Column:
    return size(split(masked_text, ","))


def is_blank(line: Column) -> Column:
    """Check whether a line contains only spaces and tabs before its line ending."""
    return (line < "!") & line.rlike(r"\A[ \t]*+\r?\z")


def strip_byte_order_mark(line: Column) -> Column:
    return when(line.startswith(BYTE_ORDER_MARK), substr(line, lit(2))).otherwise(line)


def strip_carriage_return(row: Column) -> Column:
    return when(row.endswith("\r"), left(row, length(row) - 1)).otherwise(row)


def _unquote(field: Column) -> Column:
    """Unquote a field. Any text after the closing quote is kept as is."""
    content = regexp_replace(substr(field, lit(2)), '(?s)"(?:(")|(.*+))', "$1$2")
    return when(field.startswith(QUOTE), content).otherwise(field)
