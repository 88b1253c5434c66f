"""SQL quoting and escaping for identifiers and strings that come from delivered files."""

from pyspark.sql import Column
from pyspark.sql.functions import col


def column_named(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or spaces."""
    return col(_backtick_quote(name))


def quote_identifier(name: str) -> str:
    """Quote a SQL identifier. Backticks alone do not prevent ``${variable}`` substitution."""
    quoted = _backtick_quote(name)
    return f"IDENTIFIER({string_literal(quoted)})" if "${" in name else quoted


def string_literal(text: str) -> str:
    """Build a SQL string literal, escaping dollar signs to prevent ``${variable}`` substitution."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def _backtick_quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
