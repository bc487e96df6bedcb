"""Tests for column expressions. All names and contact details are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from tallyhouse.functions import numbers, parsing, times
from tallyhouse.operators import cleaning
from tests.awkward_data import BAD_AMOUNTS, BAD_IDS, BAD_TIMES
from tests.support import create_df

VALUE_COLUMN = "value"


def evaluate(spark, expression, values, data_type="string") -> list:
    df = create_df(spark, f"{VALUE_COLUMN} {data_type}", [(value,) for value in values])
    return [result for (result,) in df.select(expression(col(VALUE_COLUMN))).collect()]


@pytest.mark.parametrize(
    ("text_format", "good", "bad"),
    [
        (parsing.USER_ID, {"007": 7, "9" * 18: 10**18 - 1}, BAD_IDS),
        (parsing.AMOUNT, {"-0.5": Decimal("-0.5"), "12": 12}, BAD_AMOUNTS),
        (parsing.TIMESTAMP, {"2000-02-29": datetime(2000, 2, 29)}, BAD_TIMES),
        (
            parsing.INT,
            {"-2147483648": -(2**31), "0" * 30 + "1": 1},
            ["2147483648", "1.0", "-"],
        ),
        (
            parsing.DATE,
            {"0001-01-01": date.min},
            ["0000-01-01", "2023-02-29", "2023-2-1"],
        ),
    ],
)
def test_formats_accept_only_well_formed_text(spark, text_format, good, bad):
    inputs = [*good, *bad, "", None]
    assert evaluate(spark, text_format.parse, inputs) == [
        good.get(text) for text in inputs
    ]
    expected_validity = [None if text is None else text in good for text in inputs]
    assert evaluate(spark, text_format.accepts, inputs) == expected_validity


def test_lenient_integer_truncates_decimals_and_defaults_to_zero(spark):
    inputs = ["3.7", "-3.7", "x", "1" * 19, "3.", None]
    assert evaluate(spark, parsing.lenient_integer, inputs) == [3, -3, 0, 0, 0, 0]


def test_duration_days_rounds_toward_negative_infinity(spark):
    start = times.moment(datetime(2024, 3, 9, 23))
    end_times = ["2024-03-10 01:00:00", "2024-03-10 23:00:00", "2024-03-09 21:00:00"]
    days = evaluate(
        spark, lambda end: times.duration_days(start, end), end_times, "timestamp_ntz"
    )
    assert days == [0, 1, -1]


def test_hour_start_preserves_hour_in_dst_gap(spark):
    hours = evaluate(spark, times.hour_start, ["2024-03-10 02:30:00"], "timestamp_ntz")
    assert hours == [datetime(2024, 3, 10, 2)]


def test_fees_round_half_away_from_zero_at_any_magnitude(spark):
    def compute_fee(amount):
        return numbers.percent_of(amount, lit(Decimal("2.5")))

    fees = evaluate(
        spark,
        compute_fee,
        ["0.02", "-0.02", "0.019", "99999999999999.98"],
        numbers.MONEY,
    )
    assert fees == [Decimal("0.001"), Decimal("-0.001"), 0, Decimal("2500000000000")]


def test_blank_to_null_converts_empty_strings_and_preserves_whitespace(spark):
    df = create_df(spark, "n int, a string", [(1, ""), (2, " "), (3, "nan"), (4, None)])
    cleaned_df = cleaning.blank_to_null(df)
    assert cleaning.drop_missing_required(cleaned_df, ["a"]).collect() == [
        (2, " "),
        (3, "nan"),
    ]
    assert cleaning.drop_missing_required(cleaned_df, []).count() == 4


def test_strict_conform_types_reports_malformed_column(spark):
    def conform_row(*row):
        df = create_df(spark, "ID string, Amount string, Paid_At string", [row])
        return cleaning.conform_types(
            df, integers=["ID"], amounts=["Amount"], timestamps=["Paid_At"], strict=True
        ).first()

    expected = {"id": 0, "amount": 0, "paid_at": None, "strict_ok": True}
    assert conform_row("guest", "", None).asDict() == expected
    with pytest.raises(PySparkException, match="column amount: 12,50"):
        conform_row("1", "12,50", None)
    with pytest.raises(PySparkException, match="column paid_at: 2024-02-30"):
        conform_row("1", "1", "2024-02-30")
