"""User-configurable load options."""

from dataclasses import dataclass

from pyspark.sql.types import DecimalType

from ledgerdock.functions.conversion import MISSING_TOKENS
from ledgerdock.functions.declared_types import BARE_NUMERIC


@dataclass(frozen=True)
class LoadRules:
    """Schema validation and value parsing options for a load.

    Attributes:
        fill_missing_columns: Fill missing columns with null instead of rejecting the file.
        reject_extra_columns: Reject a file with an unknown or duplicate header name instead of
            dropping that column.
        missing_tokens: Field values to treat as null.
        date_formats: Additional date formats, as Spark datetime patterns.
        bare_numeric: The type of a ``NUMERIC`` column declared without precision and scale.
    """

    fill_missing_columns: bool = False
    reject_extra_columns: bool = False
    missing_tokens: tuple[str, ...] = MISSING_TOKENS
    date_formats: tuple[str, ...] = ()
    bare_numeric: DecimalType = BARE_NUMERIC


DEFAULT_RULES = LoadRules()
