from datetime import date, datetime

from homeledger.functions.dates import (
    month_from_index,
    month_start,
    month_label,
    month_index,
)
from homeledger.functions.statistics import rounded_mean, rounded_percent
from homeledger.functions.text import normalize_name
from homeledger.operators.coercion import (
    coerce_keys,
    coerce_known_columns,
    coerce_numeric,
    coerce_timestamps,
)
from homeledger.sources.literal_tables import literal_table
from tests.helpers import rows


def parse_values(spark, coerce, raw_values, **options) -> dict:
    df = literal_table(
        spark, [(text, text) for text in raw_values], "text string, `a.1` string"
    )
    return dict(coerce(df, ["a.1", "absent"], **options).collect())


def test_dates_are_parsed_strictly(spark):
    expected = {
        "2024-02-29": datetime(2024, 2, 29),
        " 2024-01-05T10:11:12 ": datetime(2024, 1, 5, 10, 11, 12),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "1582-10-10": datetime(1582, 10, 10),
        **dict.fromkeys(
            ["2025-02-29", "0000-01-01", "2024-1-5", "2024", "03/15/2024", "TBD", ""]
        ),
        **dict.fromkeys(
            ["2024-01-05 24:00:00", "2024-01-05 23:59:60", "2024-01-05\n", None]
        ),
    }
    assert parse_values(spark, coerce_timestamps, expected) == expected


def test_other_date_formats_are_parsed_only_when_specified(spark):
    expected = {
        "03/15/2024": datetime(2024, 3, 15),
        "2024-03-16": datetime(2024, 3, 16),
        **dict.fromkeys(["15/03/2024", "02/30/2024", "3/5/2024", "03/15/2024 or so"]),
        " 02/03/2024T04:05:06 ": datetime(2024, 2, 3, 4, 5, 6),
        **dict.fromkeys(["01/01/0000", "02/03/2024 24:00:00"]),
    }
    assert (
        parse_values(spark, coerce_timestamps, expected, formats=["MM/dd/yyyy"])
        == expected
    )


def test_numbers_are_parsed_strictly(spark):
    expected = {"3": 3.0, "-.5": -0.5, "+2.": 2.0, " 1.2E+06 ": 1.2e6}
    expected |= dict.fromkeys(
        ["$450,000", "34,1", "12d", "3f", ".", "NaN", "inf", "1e999", "٣"]
    )
    assert parse_values(spark, coerce_numeric, expected) == expected


def test_keys_accept_only_digits(spark):
    expected = {"007": 7, "9" * 18: int("9" * 18)} | dict.fromkeys(
        ["9" * 19, "3.0", " 3", "-3"]
    )
    assert parse_values(spark, coerce_keys, expected) == expected


def test_coercion_of_known_and_duplicate_columns_is_idempotent(spark):
    df = literal_table(
        spark,
        [("2024-01-05", "2024-01-05 ", "34.5", 3, float("nan"), "01234")],
        "close_date string, close_date_1 string, latitude string, bedrooms_total int,"
        " stories double, postal_code string",
    )
    expected = [(datetime(2024, 1, 5), datetime(2024, 1, 5), 34.5, 3.0, None, "01234")]
    assert rows(coerce_known_columns(df)) == expected
    assert rows(coerce_known_columns(coerce_known_columns(df))) == expected


def test_month_functions(spark):
    timestamps = [
        (datetime(987, 6, 5),),
        (datetime(2024, 12, 31, 23, 59, 59),),
        (None,),
    ]
    df = literal_table(spark, timestamps, "at timestamp_ntz").withColumn(
        "n", month_index("at")
    )
    assert rows(
        df.select(month_label("at"), month_start("at"), month_from_index("n"))
    ) == [
        (None, None, None),
        ("0987-06", date(987, 6, 1), date(987, 6, 1)),
        ("2024-12", date(2024, 12, 1), date(2024, 12, 1)),
    ]


def test_rounding_is_half_to_even(spark):
    rates_df = literal_table(spark, [(6.80,), (6.81,), (6.82,), (6.82,)], "rate double")
    agg_exprs = [
        rounded_mean("rate", 3),
        *(rounded_percent(n, "4000") for n in ("1", "3", "107")),
    ]
    assert rows(rates_df.agg(*agg_exprs)) == [(6.812, 0.02, 0.08, 2.68)]


def test_rounded_mean_includes_values_that_overflow_decimal(spark):
    rates_df = literal_table(spark, [(2.0,), (1e15,)], "rate double")
    assert rows(rates_df.agg(rounded_mean("rate", 3))) == [(5e14 + 1,)]


def test_normalize_name_normalizes_case_and_spaces_but_keeps_accents(spark):
    names_df = literal_table(
        spark, [("  ÑANDÚ   Realty ",), ("a\tb",), ("  ",)], "name string"
    )
    assert rows(names_df.select(normalize_name("name"))) == [
        (None,),
        ("a\tb",),
        ("ñandú realty",),
    ]
