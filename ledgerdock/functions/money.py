"""Exact decimal arithmetic and formatting for monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, floor, format_number, lit, when
from pyspark.sql.types import DecimalType

MONEY = DecimalType(38, 2)

# Minimum scale Spark preserves when a product's precision would exceed 38 digits.
_MIN_PRODUCT_SCALE = 6


def zero() -> Column:
    return lit(0).cast(MONEY)


def zero_if_null(amount: Column | str) -> Column:
    return coalesce(amount, lit(0))


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return zero_if_null(F.sum(amount))


def credit_total(amount: Column) -> Column:
    return total(when(amount > 0, amount))


def debit_total(amount: Column) -> Column:
    """Return the sum of the negative amounts as a positive number."""
    return total(when(amount < 0, negate(amount)))


def negate(amount: Column) -> Column:
    """Negate an amount exactly. Unary minus and ``abs`` would round it to 34 digits."""
    return 0 - amount


def exact_abs(amount: Column) -> Column:
    return when(amount < 0, negate(amount)).otherwise(amount)


def times(amount: Column, count: Column, amount_type: DecimalType = MONEY) -> Column:
    """Multiply an amount by a row count without losing scale."""
    if amount_type.scale <= _MIN_PRODUCT_SCALE:
        return amount * count
    integer_product, fractional_product = _split_products(amount, count, amount_type)
    product_type = DecimalType(38, amount_type.scale)
    return integer_product.cast(product_type) + fractional_product.cast(product_type)


def rounded_total(
    amount: Column, count: Column, amount_type: DecimalType, places: int
) -> Column:
    """Sum ``amount * count`` and round once. The sum may exceed the range of ``amount_type``."""
    return round_split_total(*split_total(amount, count, amount_type), places)


def split_total(
    amount: Column, count: Column, amount_type: DecimalType
) -> tuple[Column, Column]:
    """Return separate unrounded, count-weighted sums of the integer and fractional parts."""
    integer_product, fractional_product = _split_products(amount, count, amount_type)
    return F.sum(integer_product), F.sum(fractional_product)


def round_split_total(
    integer_sum: Column, fractional_sum: Column, places: int
) -> Column:
    """Add the two sums from :func:`split_total` and round half away from zero."""
    truncated_fraction = when(
        integer_sum + fractional_sum < 0, ceil(fractional_sum, places + 1)
    ).otherwise(floor(fractional_sum, places + 1))
    return (integer_sum + truncated_fraction).cast(DecimalType(38, places))


def plain_text(amount: Column) -> Column:
    """Format an amount with two decimal places and no thousands separators, e.g. ``-1234.50``."""
    return amount.cast(MONEY).cast("string")


def grouped_text(amount: Column) -> Column:
    """Format an amount with two decimal places and thousands separators, e.g. ``-1,234.50``."""
    return format_number(amount.cast(MONEY), 2)


def _split_products(
    amount: Column, count: Column, amount_type: DecimalType
) -> tuple[Column, Column]:
    """Multiply the integer and fractional parts by ``count`` separately to avoid precision loss."""
    scale = max(amount_type.scale, 1)
    fraction = (amount % 1).cast(DecimalType(scale, scale))
    factor = count.cast(DecimalType(18, 0))
    return (amount - fraction).cast(DecimalType(38, 0)) * factor, fraction * factor
