from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    TimestampNTZType,
)

from ledgerdock.functions import money
from ledgerdock.functions.conversion import (
    MISSING_TOKENS,
    canonical_text,
    convert,
    null_if_missing,
)
from ledgerdock.functions.money import MONEY
from ledgerdock.runtime.metadata import create_metadata_table
from tests.support import evaluate, settings_of

CONVERSION_CASES = {
    MONEY: {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "-0.001": "0.00",
        "1e3": "1000.00",
        "5E-2": "0.05",
        " +.5 ": "0.50",
        "7.": "7.00",
        "12345678901234567.89": "12345678901234567.89",
        "0e999": "0.00",
        "1e-99999999999": "0.00",
        "9" * 36 + ".994": "9" * 36 + ".99",
        **dict.fromkeys(
            ["9" * 36 + ".995", "1e37", "1e99999999999", "1,000", "x", ".", "1e", " "]
        ),
        **dict.fromkeys(["\t1", "1\n", "1 2", "--1", "0x10", "1d", "Infinity", "١"]),
    },
    DecimalType(38, 18): {
        "0": "0." + "0" * 18,
        "1e-18": "0." + "0" * 17 + "1",
        "1e20": None,
    },
    DateType(): {
        **dict.fromkeys(
            ["2024-02-03", "2/3/2024", "02/03/2024", " 20240203 "], "2024-02-03"
        ),
        "2024-02-29T23:59:59.999999": "2024-02-29",
        "0001-01-01": "0001-01-01",
        "1582-10-10": "1582-10-10",
        **dict.fromkeys(
            ["2024-02-30", "2023-02-29", "2024", "2024-02", "2024-2-3", "13/1/2024"]
        ),
        **dict.fromkeys(
            ["2024-02-03 junk", "2024-02-03 24:00:00", "2/3/24", "0000-01-01"]
        ),
    },
    TimestampNTZType(): {
        "2024-03-10 02:30:00": "2024-03-10 02:30:00.000000",
        "2024-03-10T02:30:00.25": "2024-03-10 02:30:00.250000",
        "3/10/2024": "2024-03-10 00:00:00.000000",
        **dict.fromkeys(
            ["2024-03-10 02:30", "2024-03-10 02:30:60", "2024-03-10T02:30:00Z"]
        ),
        "2024-03-10 02:30:00.1234567": None,
    },
    LongType(): {
        " 007": "7",
        str(-(2**63)): str(-(2**63)),
        str(2**63): None,
        "1.0": None,
    },
    DoubleType(): {"1e2": "100.0", "inf": None, "1f": None},
    BooleanType(): {"TRUE": "true", "false": "false", "yes": None, "1": None},
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("data_type", CONVERSION_CASES, ids=str)
def test_conversion_is_independent_of_session_settings(spark, data_type, ansi):
    cases = CONVERSION_CASES[data_type]
    overrides = {
        "spark.sql.ansi.enabled": ansi,
        "spark.sql.session.timeZone": "America/New_York",
    }
    with settings_of(spark, overrides):
        actual = evaluate(
            spark, cases, lambda c: canonical_text(convert(c, data_type), data_type)
        )
    assert actual == cases


@settings(max_examples=10, deadline=None)
@given(
    st.sets(st.from_regex(r"\A[+-]?[0-9]{1,6}\.[0-9]{0,6}(e-?[0-9])?\Z"), min_size=20)
)
def test_decimal_conversion_matches_python(spark, numbers):
    def parse_decimal(text):
        value = Decimal(text).quantize(
            Decimal("0.001"), ROUND_HALF_UP, Context(prec=50)
        )
        return value if abs(value) < 10**4 else None

    converted = evaluate(spark, numbers, lambda text: convert(text, DecimalType(7, 3)))
    assert converted == {text: parse_decimal(text) for text in numbers}


def test_custom_date_formats(spark):
    formats = ["dd.MM.yyyy"]
    dates = evaluate(
        spark, ["03.02.2024", "junk"], lambda text: convert(text, DateType(), formats)
    )
    assert [date and date.isoformat() for date in dates.values()] == [
        "2024-02-03",
        None,
    ]


def test_missing_value_tokens_require_exact_match(spark):
    non_missing = ["Null", "none", " NA", " ", "NAN", "0"]
    values = evaluate(spark, [*MISSING_TOKENS, *non_missing], null_if_missing)
    assert [value for value in values.values() if value is not None] == non_missing


def test_money_is_formatted_exactly(spark):
    cases = {
        "-1234.5": "-1,234.50",
        "0": "0.00",
        "1" * 36 + ".01": ",".join(["111"] * 12) + ".01",
    }
    assert evaluate(spark, cases, money.grouped_text) == cases
    assert evaluate(spark, cases, money.plain_text) == {
        text: grouped.replace(",", "") for text, grouped in cases.items()
    }


def test_multiplying_by_count_preserves_decimal_scale(spark):
    decimal_type = DecimalType(38, 18)
    products = evaluate(
        spark,
        ["-12.000000000000001", "0.999999999999"],
        lambda text: money.times(
            text.cast(decimal_type), lit(3).cast("bigint"), decimal_type
        ),
    )
    assert products == {text: Decimal(text) * 3 for text in products}


@pytest.mark.parametrize(
    ("amounts", "expected"),
    [
        (["9" * 20, "0.000024999999999999"], "1" + "9" * 19 + "8"),
        (["1", "-0.000025"], "2.0000"),
        (["-1", "0.000025000000000001"], "-1.9999"),
    ],
)
def test_total_is_rounded_once_even_when_it_overflows_input_type(
    spark, amounts, expected
):
    decimal_type = DecimalType(38, 18)
    df = create_metadata_table(
        spark, zip(map(Decimal, amounts)), "amount decimal(38,18)"
    )
    doubled_total = money.rounded_total(col("amount"), lit(2), decimal_type, places=4)
    assert df.agg(doubled_total).first()[0] == Decimal(expected)
